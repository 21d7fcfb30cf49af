"""Laws of the table jobs that have no fixed output."""

import pytest
from pyspark.sql import functions as F
from postlens.sources.day_lists import MissingDumpDay, load_listed_days

from .conftest import data_dir


def test_listed_days_fail_on_bad_entry(spark):
    d = data_dir("sf0.01")
    tweets = spark.read.parquet(f"{d}/tweets.parquet")
    days = spark.read.parquet(f"{d}/load_days.parquet")
    with pytest.raises(MissingDumpDay, match="2020-4-05"):
        load_listed_days(tweets, days, "april_first_week")


def test_listed_days_repeat_a_day_listed_twice(spark):
    d = data_dir("sf0.01")
    tweets = spark.read.parquet(f"{d}/tweets.parquet")
    # A made-up day list for the test that names one day twice.
    days = spark.createDataFrame(
        [("twice", 1, "2020-04-02"), ("twice", 2, "2020-04-02")], "list_name string, position int, day string"
    )
    n_day = tweets.where("dump_date = DATE'2020-04-02'").count()
    assert load_listed_days(tweets, days, "twice").count() == 2 * n_day


def test_registered_functions_are_callable_from_sql(spark):
    from postlens.functions import register_text_functions

    register_text_functions(spark)
    row = spark.sql(
        "SELECT normalise_text('A.B,\"C') AS t, post_day('2020-04-01T08:00:00Z') AS d, "
        "post_day('2020-4-01T08:00:00Z') AS bad, post_day('2020-02-30T00:00:00Z') AS bad2"
    ).collect()[0]
    assert row["t"] == "a b  c" and str(row["d"]) == "2020-04-01"
    assert row["bad"] is None and row["bad2"] is None


def test_checked_join_same_rows_either_way(spark):
    from postlens.operators.joins import join_checked

    # Made-up rows for the test.
    big = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    small = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, w string")
    broadcast = join_checked(big, small, ["k"], "left")
    shuffled = join_checked(big, small, ["k"], "left", max_rows=0)
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
    assert "Broadcast" in broadcast._jdf.queryExecution().executedPlan().toString()


def test_hot_key_split_join_equals_plain_join(spark):
    from postlens.operators.joins import hot_keys, join_checked

    # Made-up rows for the test: key "hot" holds half of the large side.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot", 1), ("3", 2), ("none", 3)], "k string, w int")
    assert hot_keys(big, "k", 0.1) == ["hot"]
    for how in ("inner", "left"):
        split = join_checked(big, small, ["k"], how, max_rows=0)
        plain = big.join(small, "k", how)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.select(*split.columns).collect()), key=str)
