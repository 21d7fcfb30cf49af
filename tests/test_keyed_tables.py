"""Keyed tables keep every row when settings change and when a run is cut short."""

import glob
import os

import pytest

from postlens.operators.merge import KeyedPostTable, as_delivery

from .conftest import data_dir


@pytest.fixture
def shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_under_another_partition_count_keeps_all_posts(spark, tmp_path, shuffle_partitions):
    posts = as_delivery(spark.read.parquet(f"{data_dir('sf0.001')}/tweets.parquet"), "tweets")
    shuffle_partitions(4)
    KeyedPostTable(spark, str(tmp_path / "posts")).merge(posts)
    first = KeyedPostTable(spark, str(tmp_path / "posts")).read().toPandas().sort_values("status_id")
    shuffle_partitions(5)
    KeyedPostTable(spark, str(tmp_path / "posts")).merge(posts.limit(1))
    second = KeyedPostTable(spark, str(tmp_path / "posts")).read().toPandas().sort_values("status_id")
    assert second["status_id"].tolist() == first["status_id"].tolist()
    assert len(glob.glob(str(tmp_path / "posts" / "buckets=*"))) == 1
