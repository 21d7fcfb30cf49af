"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schema import TWEET_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` by name, e.g. ``tweets``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table: 18 dump columns as text plus ``dump_date``."""
    return read_table(spark, data_dir, "tweets").select(*TWEET_COLUMNS)


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered dump files: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "dump_lines").select("file_name", "line_no", "line")


def read_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named lists of dump days: ``list_name, position, day``."""
    return read_table(spark, data_dir, "load_days").select("list_name", "position", "day")
