"""Loading the posts of an explicit list of dump days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.dates import padded_date
from postlens.operators.joins import join_checked


#: Longest list of days that is also handed to the scan as a filter.
MAX_SCAN_DAYS = 1000


class MissingDumpDay(ValueError):
    """A listed day is malformed or has no dump."""


def load_listed_days(tweets: DataFrame, load_days: DataFrame, list_name: str = "full") -> DataFrame:
    """The rows of every listed dump day, once per listing (a day listed twice
    appears twice); list order does not matter.

    Raises :class:`MissingDumpDay` naming the first bad entry when a day is
    not a zero-padded real date or has no dump.  The list has one row per
    listed day; after a size check it is broadcast, so the post table is not
    shuffled.
    """
    entries = load_days.where(F.col("list_name") == list_name).select(
        "list_name", "position", "day", padded_date(F.col("day")).alias("_day")
    )
    dump_days = tweets.select(F.col("dump_date").alias("_day")).distinct()
    bad = entries.join(dump_days, "_day", "left_anti").orderBy("position").limit(1).collect()
    if bad:
        e = bad[0]
        raise MissingDumpDay(
            f"list {e['list_name']!r} position {e['position']}: day {e['day']!r} "
            "is not a valid dump day"
        )
    listed = entries.select(F.col("_day").alias("dump_date"))
    days = [r[0] for r in listed.distinct().limit(MAX_SCAN_DAYS + 1).collect()]
    if len(days) <= MAX_SCAN_DAYS:
        # The join alone would read every day; as a filter the list reaches the scan.
        tweets = tweets.where(F.col("dump_date").isin(days))
    return join_checked(tweets, listed, ["dump_date"]).select(*tweets.columns)
