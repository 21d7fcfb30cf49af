"""Ingest and keyed merge against brute-force Python versions."""

import datetime as dt
import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.operators.merge import KeyedPostTable, as_delivery
from postlens.plans.dumps import dump_file_ingest, tweet_upsert_merge
from postlens.schema import POST_COLUMNS

from .conftest import data_dir
from .test_dump_files import brute_force

WF = re.compile(r"^.*-.*-.*T.*:.*:.*Z$", re.S)


def _candidate(row):
    return (
        row["status_id"] is not None
        and re.fullmatch(r"[0-9]{1,19}", row["status_id"]) is not None
        and row["created_at"] is not None
        and WF.match(row["created_at"]) is not None
        and row["account_created_at"] is not None
        and WF.match(row["account_created_at"]) is not None
    )


def _low(v):
    return (0, "") if v is None else (1, v)


def _fav(v):
    if v is not None and re.fullmatch(r"[+-]?[0-9]+", v):
        return (1, int(v))
    return (0, 0)


def expected_merge(tweets, dump_rows):
    best = {}
    for origin, rank, rows in (("tweets", 0, tweets), ("dump", 1, dump_rows)):
        for r in rows:
            if not _candidate(r):
                continue
            key = (r["dump_date"], rank, _fav(r["favourites_count"])) + tuple(_low(r[c]) for c in POST_COLUMNS)
            out = tuple(r[c] for c in POST_COLUMNS) + (r["dump_date"], origin)
            cur = best.get(r["status_id"])
            if cur is None or key > cur[0]:
                best[r["status_id"]] = (key, out)
    return sorted(v[1] for v in best.values())


def _dump_rows(sf):
    lines = pq.read_table(f"{data_dir(sf)}/dump_lines.parquet").to_pylist()
    good, _ = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in lines])
    rows = []
    for g in good:
        r = dict(zip(("file_name",) + POST_COLUMNS, g))
        r["dump_date"] = dt.date.fromisoformat(r["file_name"][:10])
        rows.append(r)
    return rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_upsert_merge_matches_brute_force(spark, sf):
    tweets = pq.read_table(f"{data_dir(sf)}/tweets.parquet").to_pylist()
    expected = expected_merge(tweets, _dump_rows(sf))
    got = tweet_upsert_merge(spark, data_dir(sf))
    key = lambda t: tuple(_low(x) for x in t)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(expected, key=key)


def test_merge_is_idempotent(spark, tmp_path):
    tweets = spark.read.parquet(f"{data_dir('sf0.001')}/tweets.parquet")
    table = KeyedPostTable(spark, str(tmp_path / "posts"), buckets=4)
    delivery = as_delivery(tweets, "tweets")
    table.merge(delivery)
    first = sorted(tuple(r) for r in table.read().collect())
    table.merge(delivery)
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert len({r[0] for r in first}) == len(first)


def _written(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/buckets=*/*/part-*")}


def test_merging_a_delivery_again_writes_nothing(spark, tmp_path):
    table = KeyedPostTable(spark, str(tmp_path / "posts"), buckets=4)
    delivery = as_delivery(spark.read.parquet(f"{data_dir('sf0.001')}/tweets.parquet"), "tweets")
    table.merge(delivery)
    before = _written(tmp_path / "posts")
    table.merge(delivery)
    assert _written(tmp_path / "posts") == before


def test_posts_that_are_stored_in_a_later_version_leave_their_buckets_alone(spark, tmp_path):
    table = KeyedPostTable(spark, str(tmp_path / "posts"), buckets=8)
    posts = as_delivery(spark.read.parquet(f"{data_dir('sf0.001')}/tweets.parquet"), "tweets")
    table.merge(posts)
    before, rows = _written(tmp_path / "posts"), table.read().count()
    # Made-up deliveries: every post as it was a year earlier, one of them changed a year later.
    changed = table.read().orderBy("status_id").limit(1).withColumn("text", F.lit("changed")).withColumn("dump_date", F.add_months("dump_date", 12))
    table.merge(table.read().withColumn("dump_date", F.add_months("dump_date", -12)).unionByName(changed))
    after = _written(tmp_path / "posts")
    assert len(before.keys() - after.keys()) == 1 and len(after.keys() - before.keys()) == 1
    assert table.read().count() == rows and table.read().where("text = 'changed'").count() == 1


def test_ingest_lands_brute_force_good_records(spark):
    got = dump_file_ingest(spark, data_dir("sf0.01"))
    exp = _dump_rows("sf0.01")
    cols = ("file_name", "dump_date") + POST_COLUMNS
    key = lambda t: tuple(_low(x) for x in t)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(
        (tuple(r[c] for c in cols) for r in exp), key=key
    )
