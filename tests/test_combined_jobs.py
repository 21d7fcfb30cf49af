"""Jobs built on others agree with them and with plain Python."""

import datetime as dt
import re

import pyarrow.parquet as pq

from postlens.plans import dumps, hashtags

from .conftest import data_dir

ODD = data_dir("odd")


def _real_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", text):
        return False
    try:
        return bool(dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ"))
    except ValueError:
        return False


def test_merging_a_delivery_again_changes_nothing(spark):
    once, twice = (job(spark, ODD) for job in (dumps.tweet_upsert_merge, dumps.keyed_merge_rerun))
    assert once.columns == twice.columns
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_hashtag_trends_side_by_side(spark):
    long = {(r.day, r.hashtag): r.moving_avg for r in hashtags.hashtag_daily_trend(spark, ODD).collect()}
    wide = hashtags.hashtag_trend_comparison(spark, ODD).collect()
    got = {(r.day, tag): r[f"tag_{i}"] for r in wide for i, tag in enumerate(r.hashtags, 1) if r[f"tag_{i}"] is not None}
    assert got == long
