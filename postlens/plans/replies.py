"""Jobs on who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import replies as R
from postlens.sources.tables import read_tweets


def reply_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversation of every post: all posts that replies lead to, through
    any number of steps, and how many there are."""
    return R.reply_conversations(read_tweets(spark, data_dir))
