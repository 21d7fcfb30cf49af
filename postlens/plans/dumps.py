"""Ingest jobs for delivered dump files (a table of raw lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.changes import delivery_changes as compare_delivery
from postlens.operators.merge import KeyedPostTable, as_delivery, merge_deliveries
from postlens.plans.output import write_by_day
from postlens.schema import DUMP_RECORD_COLUMNS, POST_COLUMNS
from postlens.session import checkpointed, new_output_dir
from postlens.sources.dump_files import DumpParse, parse_dump_lines, split_lines_read, validate_headers
from postlens.sources.tables import read_dump_lines, read_tweets

GOOD_RECORD_SCHEMA = "file_name STRING, dump_date DATE, " + ", ".join(f"{c} STRING" for c in POST_COLUMNS)


def ingest_dump_lines(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    """Parse dump lines once, then land good records partitioned by dump day,
    quarantine bad ones (file, first line, reason, raw text) and write a
    per-file report.  Returns the landed good records."""
    parsed_path = f"{base}/_records"
    parse_dump_lines(lines).records.write.mode("errorifexists").parquet(parsed_path)
    parsed = DumpParse(spark.read.parquet(parsed_path))
    write_by_day(parsed.good(), f"{base}/posts")
    write_by_day(parsed.quarantine(), f"{base}/quarantine")
    parsed.report(lines).write.mode("errorifexists").parquet(f"{base}/report")
    return spark.read.schema(GOOD_RECORD_SCHEMA).parquet(f"{base}/posts").select(*DUMP_RECORD_COLUMNS)


def dump_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse newly delivered dump files, quarantine broken records and land
    good records in a day-partitioned post table."""
    base = out_dir or new_output_dir(spark, "dump_ingest")
    return ingest_dump_lines(spark, read_dump_lines(spark, data_dir), base)


def dump_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, blank lines, good and broken records."""
    lines = read_dump_lines(spark, data_dir)
    return parse_dump_lines(lines).report(lines)


def dump_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: whether its header matches the 18-column layout."""
    return validate_headers(read_dump_lines(spark, data_dir))


def dump_line_split_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy line-by-line read, with its fragment rows."""
    return split_lines_read(read_dump_lines(spark, data_dir))


def tweet_upsert_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the post table and then the good records of the newly delivered
    dump files into a table keyed by status_id, keeping each post's latest
    delivery."""
    base = out_dir or new_output_dir(spark, "post_merge")
    delivered = parse_dump_lines(read_dump_lines(spark, data_dir)).good()
    table = KeyedPostTable(spark, f"{base}/posts")
    table.merge(as_delivery(read_tweets(spark, data_dir), "tweets"))
    table.merge(as_delivery(delivered.drop("file_name"), "dump"))
    return table.read()


def keyed_merge_rerun(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The post table after the same delivery was merged into it twice, as
    when a finished job is started again: the second merge changes nothing."""
    base = out_dir or new_output_dir(spark, "post_merge")
    delivered = parse_dump_lines(read_dump_lines(spark, data_dir)).good().drop("file_name")
    delivery = checkpointed(as_delivery(delivered, "dump"))
    table = KeyedPostTable(spark, f"{base}/posts")
    table.merge(as_delivery(read_tweets(spark, data_dir), "tweets"))
    return merge_deliveries(table, [delivery, delivery])


def dump_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken records of delivered dump files, with file, first line, reason
    and raw text, for operators of the ingest to inspect or repair."""
    return parse_dump_lines(read_dump_lines(spark, data_dir)).quarantine()


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivered posts are new, which changed and in which columns, to
    look at before they are merged."""
    return compare_delivery(read_tweets(spark, data_dir), parse_dump_lines(read_dump_lines(spark, data_dir)).good())
