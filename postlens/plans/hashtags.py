"""Hashtag jobs over the post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import hashtags as H
from postlens.operators.users import most_active, user_profile
from postlens.plans.output import save_csv
from postlens.sources.tables import read_tweets


def top_hashtags_global(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 15 most used hashtags over whole rows of every dump day, normalised
    ('.', ',' and '"' blanked, lower-cased, single-space split), saved as a
    headered CSV folder.  Whole rows are used because broken records push
    text into other columns."""
    result = H.top_hashtags(read_tweets(spark, data_dir), "global", 15)
    return save_csv(spark, result, "top_hashtags_global", out_dir)


def top_hashtags_country(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 15 most used normalised hashtags in the text of Brazil's posts,
    saved as a headered CSV folder."""
    result = H.top_hashtags(read_tweets(spark, data_dir), "country", 15)
    return save_csv(spark, result, "top_hashtags_country", out_dir)


def hashtags_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 tags of the text column as written (no blanking, no case folding)."""
    return H.top_hashtags(read_tweets(spark, data_dir), "raw_text", 15)


def hashtags_raw_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 tags over whole rows as written."""
    return H.top_hashtags(read_tweets(spark, data_dir), "raw_row", 15)


def hashtags_cased_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 tags over whole rows, punctuation blanked, case kept."""
    return H.top_hashtags(read_tweets(spark, data_dir), "cased_row", 15)


def hashtags_raw_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 tags of Brazil's post text as written."""
    return H.top_hashtags(read_tweets(spark, data_dir), "raw_country", 15)


def hashtags_whitespace_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 tags over whole rows, lower-cased, split on any whitespace."""
    return H.top_hashtags(read_tweets(spark, data_dir), "whitespace_row", 15)


def hashtag_variants_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven tokenisations side by side, top 15 each, from one scan."""
    return H.hashtag_variant_table(read_tweets(spark, data_dir))


def top_hashtags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most used normalised text tags of every country code."""
    return H.top_hashtags_per_group(read_tweets(spark, data_dir), "country_code", 15)


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most mentioned '@' accounts in post text."""
    return H.top_mentions(read_tweets(spark, data_dir), 15)


def top_hashtags_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 tags used by the most distinct authors."""
    return H.top_hashtags_by_authors(read_tweets(spark, data_dir), 15)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts holding both tags, for every pair of distinct normalised text tags."""
    return H.hashtag_cooccurrence(read_tweets(spark, data_dir))


def new_hashtags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last 2020 post day of every text tag, and its total use."""
    return H.hashtag_lifetimes(read_tweets(spark, data_dir), 2020)


def hashtag_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day trailing mean of daily use of each of the 15 top global tags."""
    return H.hashtag_daily_trend(read_tweets(spark, data_dir), 15, 5, 2020)


def hashtag_trend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-day trends of the 15 top global tags side by side, one row per day."""
    return H.compare_hashtag_trends(read_tweets(spark, data_dir), 15, 5, 2020)


def user_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three favourite text tags of each of the 100 most active authors."""
    tweets = read_tweets(spark, data_dir)
    authors = most_active(user_profile(tweets), 100)
    return H.user_top_hashtags(tweets, authors, 3)


def top_hashtags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most used whole-row tags of each 2020 post day: what trended when."""
    return H.top_hashtags_per_day(read_tweets(spark, data_dir), 15, 2020)
