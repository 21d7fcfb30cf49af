"""Lines that many documents repeat, removed batch by batch.

The hashes of all lines seen so far are kept in sorted runs.  A new batch is
anti-joined with the runs, which leaves the lines nobody had before, and these
become a run of their own.  When a level holds enough runs they are merged
into one of the next level, so a hash is rewritten once per level and a batch
meets few runs, however many batches came before.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.documents import fingerprint, id_order, original_id
from postlens.session import new_output_dir

#: Shorter lines, such as list marks and headings, are never removed.
MIN_LINE_CHARS = 10

#: Batches that a whole table is worked off in.
BATCHES = 5

#: Runs of one level that are merged into one of the next.
FAN_IN = 3

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends,
    A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """The lines of all batches so far, as levels of runs.

    A run is a table bucketed and sorted by ``line``, so the join with it
    moves and sorts the batch, not the run.  No line is in two runs of the
    levels.  Leaving the ``with`` block forgets the table names; files stay.
    """

    def __init__(self, spark: SparkSession, fan_in: int = FAN_IN):
        self.spark = spark
        self.fan_in = fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self._names: list[str] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _lines(self, run: str) -> DataFrame:
        return self.spark.table(run).select("line")

    def _save(self, rows: DataFrame, level: int) -> str:
        name, path = f"line_run_{uuid.uuid4().hex}", new_output_dir(self.spark, f"line-run-{level}")
        rows.write.bucketBy(self.buckets, "line").sortBy("line").option("path", path).saveAsTable(name)
        self._names.append(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        return path

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                merged = reduce(DataFrame.union, map(self._lines, runs)).repartition(self.buckets, "line")
                self.levels[level] = []
                self._save(merged, level + 1)

    def admit(self, lines: DataFrame) -> str:
        """Add a batch: ``line`` (unique) and any other columns.  Returns the
        folder with the rows whose line no earlier batch had."""
        for run in (run for runs in self.levels for run in runs):
            lines = lines.join(self._lines(run), "line", "left_anti")
        path = self._save(lines, 0)
        self._compact()
        return path


def _lines_of_documents(docs: DataFrame, min_chars: int) -> DataFrame:
    """``line, ord, ver, places``: where each document has each line."""
    lines = docs.select("ord", "ver", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keyed = lines.select("ord", "ver", "place", line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    return keyed.groupBy(fingerprint(F.col("line")).alias("line"), "ord", "ver").agg(F.collect_set("place").alias("places"))


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_LINE_CHARS,
    batches: int = BATCHES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` for every row.

    Lines with a key (see ``line_key``) of ``min_chars`` or more code points
    stay only in the first document that has them, every time it has them.
    Documents follow their id, a NULL id first; rows that repeat an id with
    another text are documents of their own, rows that repeat both are one.
    NULL and empty text are one empty line.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = docs.select(id_order(id_col).alias("ord"), fingerprint(text).alias("ver"), text.alias("text"))
    # Batches are ranges of ids, so a line's first document is in the first batch that has the line.
    cuts = docs.agg(F.percentile_approx("ord", [i / batches for i in range(1, batches)])).collect()[0][0] or []
    batch = sum(((F.col("ord") > cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    path = new_output_dir(spark, "document-lines")
    _lines_of_documents(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    place = "ord BIGINT, ver BINARY, places ARRAY<INT>"
    lines = spark.read.schema(f"line BINARY, {place}, batch INT").parquet(path)
    with LineRuns(spark, fan_in) as runs:
        firsts = [
            runs.admit(
                lines.where(F.col("batch") == i).groupBy("line").agg(F.min(F.struct("ord", "ver", "places")).alias("first"))
            )
            for i in range(len(set(cuts)) + 1)
        ]
    first = spark.read.schema(f"first STRUCT<{place}>").parquet(*firsts).select("first.*")
    owned = first.groupBy("ord", "ver").agg(F.flatten(F.collect_list("places")).alias("owned"))
    split = docs.join(owned, ["ord", "ver"], "left").select("ord", "owned", F.split("text", "\n").alias("lines"))
    short = F.transform("lines", lambda line, place: F.when(F.length(line_key(line)) < min_chars, place))
    stay = F.array_sort(F.concat(F.coalesce("owned", F.array().cast("array<int>")), F.filter(short, lambda p: p.isNotNull())))
    # The one-element array holds lines and places for the inner function, which would else compute them for every line.
    kept = F.transform(
        F.array(F.struct("lines", stay.alias("stay"))),
        lambda d: F.struct(F.size(d["stay"]).alias("n"), F.array_join(F.transform(d["stay"], lambda p: d["lines"][p]), "\n").alias("text")),
    )[0]
    n_lines = F.size("lines").cast("long")
    return split.select(original_id().alias("doc_id"), n_lines.alias("n_lines"), kept.alias("kept")).select(
        "doc_id", "n_lines", (F.col("n_lines") - F.col("kept.n")).alias("n_dropped"), F.col("kept.text").alias("kept_text")
    )
