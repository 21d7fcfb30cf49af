"""Dump-line parsing against a brute-force RFC 4180 reader written here."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.schema import POST_COLUMNS
from postlens.sources.dump_files import parse_dump_lines, split_lines_read, validate_headers

from .conftest import data_dir

BOM = "\ufeff"


def parse_record(text):
    """Fields of one record, or None when the quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def brute_force(rows):
    files = defaultdict(list)
    for f, no, line in rows:
        files[f].append((no, line))
    good, bad, report = [], [], {}
    for f, lines in files.items():
        lines.sort()
        clean = []
        for no, line in lines:
            if line.endswith("\r"):
                line = line[:-1]
            if no == 1 and line.startswith(BOM):
                line = line[1:]
            clean.append((no, line))
        header = clean[0][1].split(",")
        n_blank = n_good = n_bad = 0
        records, cur, in_quote = [], None, False
        for no, line in clean[1:]:
            if not in_quote:
                if cur is not None:
                    records.append(cur)
                cur = (no, [line])
            else:
                cur[1].append(line)
            if line.count('"') % 2:
                in_quote = not in_quote
        if cur is not None:
            records.append(cur)
        for no, parts in records:
            text = "\n".join(parts)
            if len(parts) == 1 and text == "":
                n_blank += 1
                continue
            fields = parse_record(text)
            if fields is None or len(fields) != len(header):
                n_bad += 1
                bad.append((f, no, text))
                continue
            n_good += 1
            by_name = dict(zip(header, fields))
            good.append((f,) + tuple(by_name.get(c) for c in POST_COLUMNS))
        report[f] = (len(lines), n_blank, n_good, n_bad)
    brute_force.bad = bad
    return good, report


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_lines", [8192, 7])
def test_parse_matches_brute_force(spark, sf, block_lines):
    path = f"{data_dir(sf)}/dump_lines.parquet"
    rows = pq.read_table(path).to_pylist()
    exp_good, exp_report = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in rows])
    lines = spark.read.parquet(path)
    parsed = parse_dump_lines(lines, block_lines=block_lines)
    got_good = [tuple(r) for r in parsed.good().drop("dump_date").collect()]
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(got_good, key=key) == sorted(exp_good, key=key)
    got_report = {r["file_name"]: (r["n_lines"], r["n_blank"], r["n_good"], r["n_bad"]) for r in parsed.report(lines).collect()}
    assert got_report == exp_report


def test_record_spanning_blocks_and_odd_quoting(spark):
    # Made-up file for the test: a quoted text with line breaks, a blank line,
    # a doubled quote, a field with a comma, a short record and a cut-off one.
    header = ",".join(POST_COLUMNS)
    rest = ",".join(["x"] * 13)
    lines = [
        header + "\r",
        '1,2,3,4,"a\nb\n\nc ""q"", d",' + rest,
        "",
        '5,6,7,8,"",' + rest,
        "9,10",
        '11,12,13,14,"never closed',
        "more",
    ]
    physical = []
    for text in lines:
        physical.extend(text.split("\n"))
    df = spark.createDataFrame(
        [("2020-04-01_posts_00001.csv", i + 1, t) for i, t in enumerate(physical)],
        "file_name string, line_no bigint, line string",
    )
    parsed = parse_dump_lines(df, block_lines=2)
    good = parsed.good().orderBy("status_id").collect()
    assert [r["status_id"] for r in good] == ["1", "5"]
    assert good[0]["text"] == 'a\nb\n\nc "q", d'
    assert good[1]["text"] == ""
    assert good[0]["dump_date"].isoformat() == "2020-04-01"
    report = parsed.report(df).collect()[0]
    assert (report["n_blank"], report["n_good"], report["n_bad"]) == (1, 2, 2)
    reasons = sorted(r["reason"] for r in parsed.quarantine().collect())
    assert reasons == ["field_count", "unterminated_quote"]


def test_header_validation(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/dump_lines.parquet")
    rows = {r["file_name"]: r for r in validate_headers(lines).collect()}
    assert rows["2020-04-15_posts_00000.csv"]["status"] == "reordered"
    assert rows["2020-04-03_posts_00000.csv"]["has_bom"] is True
    assert all(r["status"] in ("ok", "reordered") for r in rows.values())
    counts = lines.groupBy("file_name").count().collect()
    assert {r["file_name"]: r["count"] for r in counts} == {f: r["n_lines"] for f, r in rows.items()}


def test_split_read_gives_fragments(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/dump_lines.parquet")
    legacy = split_lines_read(lines)
    n_lines = lines.where("line_no > 1 AND line NOT IN ('', '\r')").count()
    assert legacy.count() == n_lines
    assert legacy.where(F.col("created_at").isNull()).count() > 0


def test_long_open_record_is_kept_whole_in_parts(spark):
    # Made-up file for the test: a record whose quote never closes runs to
    # the end of the file over seven lines.
    header = ",".join(POST_COLUMNS)
    physical = [header, "1,2,3,4,x,y,,,,,,,,,,,," + ",z", '5,6,7,8,"open'] + [f"tail {i}" for i in range(6)]
    df = spark.createDataFrame(
        [("2020-04-02_posts_00001.csv", i + 1, t) for i, t in enumerate(physical)],
        "file_name string, line_no bigint, line string",
    )
    parsed = parse_dump_lines(df, block_lines=3, max_record_lines=2)
    parts = parsed.quarantine().where("first_line = 3").orderBy("part").collect()
    assert [p["part"] for p in parts] == [0, 1, 2, 3]
    assert "\n".join(p["raw_text"] for p in parts) == "\n".join(physical[2:])
    assert parts[0]["reason"] == "unterminated_quote"
    report = parsed.report(df).collect()[0]
    assert (report["n_lines"], report["n_good"], report["n_bad"]) == (9, 0, 2)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, sf):
    from postlens.plans.dumps import dump_record_quarantine

    path = f"{data_dir(sf)}/dump_lines.parquet"
    rows = pq.read_table(path).to_pylist()
    brute_force([(r["file_name"], r["line_no"], r["line"]) for r in rows])
    got = sorted((r["file_name"], r["first_line"], r["raw_text"]) for r in dump_record_quarantine(spark, data_dir(sf)).collect())
    assert got == sorted(brute_force.bad)
    assert len(got) > 0


# Made-up field values for the test: text with the characters RFC 4180 must quote.
_field = st.one_of(
    st.none(),
    st.just(""),
    st.text(alphabet=st.sampled_from(['a', 'b', ' ', ',', '"', '\n', 'é', '#']), min_size=1, max_size=12),
)


def _encode(value):
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"\n') or value != value.strip(" "):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.tuples(_field, _field, _field), min_size=1, max_size=8), crlf=st.booleans())
def test_parse_round_trips_generated_records(spark, records, crlf):
    header = ",".join(POST_COLUMNS)
    rest = ",".join(["x"] * (len(POST_COLUMNS) - 3))
    body = "\n".join(",".join(_encode(v) for v in r) + "," + rest for r in records)
    physical = (header + "\n" + body).split("\n")
    if crlf:
        physical = [line + "\r" for line in physical]
    df = spark.createDataFrame(
        [("2020-04-03_posts_00009.csv", i + 1, t) for i, t in enumerate(physical)],
        "file_name string, line_no bigint, line string",
    )
    parsed = parse_dump_lines(df, block_lines=3)
    got = sorted(
        ((r["status_id"], r["user_id"], r["created_at"]) for r in parsed.good().collect()),
        key=lambda t: tuple((x is None, x) for x in t),
    )
    # Each physical line loses one trailing CR, so values read back the same
    # from LF and CRLF files.
    expected = sorted(records, key=lambda t: tuple((x is None, x) for x in t))
    assert got == expected
