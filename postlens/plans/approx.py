"""Approximate jobs: sketches for dashboards over very large dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import post_day
from postlens.functions.numbers import lenient_int
from postlens.functions.predicates import has_valid_day, well_formed
from postlens.operators import approx as AP
from postlens.operators import topics as TP
from postlens.operators.hashtags import TEXT_TAGS, VARIANTS, tag_occurrences
from postlens.operators.trends import DEFAULT_COUNTRIES
from postlens.sources.tables import read_tweets


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per post day of well-formed rows."""
    rows = read_tweets(spark, data_dir).where(well_formed() & has_valid_day("created_at"))
    rows = rows.withColumn("day", post_day(F.col("created_at")))
    return AP.approx_distinct(rows, ["day"], "user_id", "n_users_est")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct content terms of 2020 US posts."""
    rows = TP.topic_rows(read_tweets(spark, data_dir), "US", 2020)
    terms = TP.tokenize(rows, TP.default_stop_words()).select(F.explode("tokens").alias("term"))
    return AP.approx_distinct(terms, [], "term", "n_terms_est")


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row hashtags holding at least 1% of all tag occurrences, with
    estimated counts, from a frequent-items sketch."""
    occ = tag_occurrences(read_tweets(spark, data_dir), VARIANTS["global"])
    return AP.heavy_hitters(occ, "hashtag", 0.01, 0.005)


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate follower quartiles and 99th percentile per country."""
    rows = read_tweets(spark, data_dir).where(
        well_formed() & F.col("country_code").isin(*DEFAULT_COUNTRIES)
    ).select("country_code", lenient_int(F.col("followers_count")).alias("f"))
    rows = rows.where(F.col("f").isNotNull())
    return AP.approx_quantiles(rows, ["country_code"], "f", [0.25, 0.5, 0.75, 0.99], "followers")


def approx_hashtag_distinct_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised text tags per stored country code."""
    rows = read_tweets(spark, data_dir).where(F.col("country_code").isNotNull())
    occ = tag_occurrences(rows, TEXT_TAGS, "country_code")
    return AP.approx_distinct(occ, ["country_code"], "hashtag", "n_tags_est")
