"""Parsing delivered dump files that arrive as a table of raw text lines.

A file is its lines in ``line_no`` order.  Records follow RFC 4180: a quoted
field may hold commas, doubled quotes and line breaks, so one record may span
several lines.  Whether a line starts a record depends on the quotes in all
lines before it, i.e. on a per-file prefix sum of quote counts.

That prefix sum is computed in two levels so that no task ever holds a whole
file: a window inside fixed-size blocks of lines (bounded), plus a running
total over the per-block sums (one row per block, checkpointed).  Records are
then assembled by grouping lines on ``(file, first line, part)``, where a
part holds at most ``max_record_lines`` lines, so no group is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.dates import date_in_name
from postlens.operators.joins import join_checked
from postlens.schema import POST_COLUMNS, POST_SCHEMA, ddl
from postlens.session import checkpointed

BYTE_ORDER_MARK = "\ufeff"

# One RFC 4180 field: a quoted field (inner quotes doubled) or an unquoted run
# without commas and quotes.  A field starts at the beginning of the record or
# right after a comma.  Possessive quantifiers keep the regex engine from
# recursing on long fields.
FIELD_PATTERN = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


@dataclass(frozen=True)
class DumpParse:
    """Results of parsing dump lines.

    ``records``: one row per record or blank line, with its raw text and the
    parsed post columns; ``good`` rows are complete and have as many fields
    as their file's header.
    """

    records: DataFrame

    def good(self) -> DataFrame:
        """Good records: ``file_name, dump_date`` and the 18 post columns."""
        return self.records.where("kind = 'good'").select(
            "file_name", "dump_date", *POST_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Bad records with their file, first line number, reason and raw
        text; a record longer than one part has one row per part."""
        return self.records.where("kind IN ('bad', 'continued')").select(
            "file_name", "dump_date", "first_line", "part", "n_lines", "reason", "raw_text"
        )

    def report(self, lines: DataFrame) -> DataFrame:
        """Per file: lines, blank lines, good and bad records."""
        per_file = self.records.groupBy("file_name").agg(
            F.count_if(F.col("kind") == "blank").cast("long").alias("n_blank"),
            F.count_if(F.col("kind") == "good").cast("long").alias("n_good"),
            F.count_if(F.col("kind") == "bad").cast("long").alias("n_bad"),
        )
        n_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
        return n_lines.join(per_file, "file_name", "left").select(
            "file_name",
            "n_lines",
            *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_blank", "n_good", "n_bad")],
        )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return from every line and the byte-order
    mark from line 1; keep flags saying whether either was there."""
    raw = F.col("line")
    has_cr = raw.endswith("\r")
    no_cr = F.regexp_replace(raw, "\r\\z", "")
    has_bom = (F.col("line_no") == 1) & raw.startswith(BYTE_ORDER_MARK)
    text = F.when(has_bom, F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")).otherwise(no_cr)
    return lines.select(
        "file_name", "line_no", text.alias("text"), has_cr.alias("has_crlf"), has_bom.alias("has_bom")
    )


def headers(cleaned: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1 split at commas) and flags."""
    return cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("text"), ",").alias("header"), "has_bom", "has_crlf"
    )


def _quotes(col: Column) -> Column:
    return F.length(col) - F.length(F.regexp_replace(col, '"', ""))


def _inner(upper: int):
    """Lines of the same block up to ``upper`` rows from the current one."""
    return Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, upper)


def _blocks_before():
    return Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)


def _block_offsets(df: DataFrame, value: str, fn, out: str) -> DataFrame:
    """Per file and block: ``fn`` (sum or max) of ``value`` over all earlier
    blocks of the file.  One row per block."""
    per_block = df.groupBy("file_name", "_block").agg(fn(value).alias("_bval"))
    return per_block.select("file_name", "_block", fn("_bval").over(_blocks_before()).alias(out))


def _quote_state(df: DataFrame, quote_offsets: DataFrame) -> DataFrame:
    """Add ``_start_line``: the line number when the quotes before the line
    (earlier blocks plus earlier lines of its block) are balanced."""
    before = F.coalesce(F.col("_qoff"), F.lit(0)) + F.coalesce(F.sum("_q").over(_inner(-1)), F.lit(0))
    joined = df.join(quote_offsets, ["file_name", "_block"], "left")
    return joined.withColumn("_start_line", F.when(before % 2 == 0, F.col("line_no"))).drop("_qoff")


def record_starts(cleaned: DataFrame, block_lines: int = 8192) -> tuple[DataFrame, DataFrame]:
    """Per-block offsets for the two running totals of the record split:
    quotes in earlier blocks (``_qoff``) and the last record start in earlier
    blocks (``_soff``), with the first line of the file's record that never
    closes (``_open_line``, NULL if none).  Computed from a checkpointed narrow copy of the lines
    (file, line, block, quote count), so the text is read once for them."""
    narrow = checkpointed(
        cleaned.where(F.col("line_no") > 1)
        .select(
            "file_name",
            "line_no",
            _quotes(F.col("text")).alias("_q"),
            F.floor(F.col("line_no") / block_lines).alias("_block"),
        )
        .repartition("file_name", "_block")
    )
    quote_offsets = checkpointed(_block_offsets(narrow, "_q", F.sum, "_qoff"))
    starts = _quote_state(narrow, quote_offsets)
    # Only the last record of a file can stay open, and does if its quotes are odd in number.
    never_closed = starts.groupBy("file_name").agg(
        F.when(F.sum("_q") % 2 == 1, F.max("_start_line")).alias("_open_line")
    )
    start_offsets = checkpointed(
        _block_offsets(starts, "_start_line", F.max, "_soff").join(never_closed, "file_name", "left")
    )
    return quote_offsets, start_offsets


def assemble_records(
    cleaned: DataFrame, block_lines: int = 8192, max_record_lines: int = 10000
) -> DataFrame:
    """Group the data lines (line 2 on) of each file into records.

    Columns: ``file_name, first_line, part, n_lines, quotes, raw_text,
    is_blank``.  A blank line outside quoted fields is a row of its own with
    ``is_blank``.  A complete record is gathered whole, however many lines it
    has.  One whose quote stays open swallows the rest of its file, so it is
    gathered in parts of at most ``max_record_lines`` lines (``part`` 0, 1,
    ...), and every one of its lines is kept.

    A line starts a record when the quotes before it in its file are
    balanced; a line belongs to the last start at or before it.  Both are
    running totals over the file, computed as a window inside blocks of
    ``block_lines`` lines plus per-block offsets (one row per block).  The
    text is shuffled once by block and once more to gather each record.
    """
    quote_offsets, start_offsets = record_starts(cleaned, block_lines)
    body = cleaned.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        "text",
        _quotes(F.col("text")).alias("_q"),
        F.floor(F.col("line_no") / block_lines).alias("_block"),
    ).repartition("file_name", "_block")
    starts = _quote_state(body, quote_offsets)
    lines = starts.join(start_offsets, ["file_name", "_block"], "left").withColumn(
        "first_line", F.coalesce(F.max("_start_line").over(_inner(0)), F.col("_soff"))
    )
    is_open = F.col("first_line").eqNullSafe(F.col("_open_line"))
    part = F.when(is_open, F.floor((F.col("line_no") - F.col("first_line")) / max_record_lines)).otherwise(0).cast("int")
    grouped = lines.groupBy("file_name", "first_line", part.alias("part")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_q").alias("quotes"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
    )
    raw_text = F.array_join(F.transform("_parts", lambda p: p["text"]), "\n")
    return grouped.select(
        "file_name",
        "first_line",
        "part",
        "n_lines",
        "quotes",
        raw_text.alias("raw_text"),
        ((F.col("n_lines") == 1) & (raw_text == "")).alias("is_blank"),
    )


def split_fields(text: Column) -> Column:
    """The raw fields of a record text (quotes still on)."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def field_values(fields: Column) -> Column:
    """Unquote fields: a quoted field loses its quotes and doubled quotes
    become one; an unquoted empty field is NULL; spaces are kept."""
    return F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).when(f == "", F.lit(None).cast("string")).otherwise(f),
    )


def parse_dump_lines(lines: DataFrame, block_lines: int = 8192, max_record_lines: int = 10000) -> DumpParse:
    """Parse raw dump lines into records with the 18 post columns.

    Columns map by header name, so a file listing them in another order reads
    correctly.  ``kind`` is ``good``, ``bad`` (with a ``reason``),
    ``continued`` (a later part of a bad record longer than
    ``max_record_lines`` lines) or ``blank``.
    """
    cleaned = clean_lines(lines)
    records = assemble_records(cleaned, block_lines, max_record_lines)
    hdr = headers(cleaned).select("file_name", "header")
    fields = split_fields(F.col("raw_text"))
    # One header row per file; a file may hold a large share of all records.
    parsed = join_checked(records, hdr, ["file_name"], "left").withColumn("_fields", fields)
    consistent = F.array_join(F.col("_fields"), ",") == F.col("raw_text")
    reason = (
        F.when(F.col("part") > 0, F.lit("continued"))
        .when(F.col("quotes") % 2 == 1, F.lit("unterminated_quote"))
        .when(~consistent, F.lit("malformed_quoting"))
        .when(F.col("header").isNull(), F.lit("missing_header"))
        .when(F.size("_fields") != F.size("header"), F.lit("field_count"))
    )
    kind = (
        F.when(F.col("is_blank"), F.lit("blank"))
        .when(F.col("part") > 0, F.lit("continued"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    values = field_values(F.col("_fields"))
    good = F.col("_kind") == "good"
    columns = []
    for name in POST_COLUMNS:
        pos = F.array_position(F.col("header"), name).cast("int")
        columns.append(F.when(good & (pos > 0), F.element_at(F.col("_values"), pos)).alias(name))
    out = (
        parsed.withColumn("_kind", kind)
        .withColumn("reason", F.when(F.col("_kind").isin("bad", "continued"), reason))
        .withColumn("_values", F.when(good, values))
        .select(
            "file_name",
            date_in_name(F.col("file_name")).alias("dump_date"),
            "first_line",
            "part",
            "n_lines",
            F.col("_kind").alias("kind"),
            "reason",
            "raw_text",
            *columns,
        )
    )
    return DumpParse(out)


EXPECTED_HEADER = list(POST_COLUMNS)


def validate_headers(lines: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Per file: ``ok``, ``reordered`` (same names, other order) or ``mismatch``,
    whether line 1 had a byte-order mark or CRLF ending, and the line count."""
    expected_col = F.array(*[F.lit(c) for c in (expected or EXPECTED_HEADER)])
    cleaned = clean_lines(lines)
    hdr = headers(cleaned)
    status = (
        F.when(F.col("header") == expected_col, F.lit("ok"))
        .when(F.array_sort("header") == F.array_sort(expected_col), F.lit("reordered"))
        .otherwise(F.lit("mismatch"))
    )
    n_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    return hdr.join(n_lines, "file_name", "right").select(
        "file_name",
        F.coalesce(status, F.lit("mismatch")).alias("status"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        F.coalesce(F.col("has_crlf"), F.lit(False)).alias("has_crlf"),
        "n_lines",
    )


def split_lines_read(lines: DataFrame) -> DataFrame:
    """The line-by-line read of old: every non-empty data line parsed on its
    own as a CSV record, fields by position, with the CSV reader's default
    options.  Multi-line posts come out as fragment rows: the first holds the
    columns up to the line break, the next starts with the rest of the text
    in ``status_id``."""
    cleaned = clean_lines(lines).where((F.col("line_no") > 1) & (F.col("text") != ""))
    parsed = F.from_csv(F.col("text"), ddl(POST_SCHEMA))
    return cleaned.select("file_name", "line_no", parsed.alias("r")).select("file_name", "line_no", "r.*")
