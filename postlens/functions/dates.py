"""Date expressions over the text timestamps of the dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_text(col: Column) -> Column:
    """The text before the first 'T' (the whole text when there is none)."""
    return F.substring_index(col, "T", 1)


def padded_date(text: Column) -> Column:
    """``text`` as a DATE when it is a zero-padded, real 'YYYY-MM-DD' date, else NULL."""
    return F.when(text.rlike(_PADDED_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def post_day(col: Column) -> Column:
    """The calendar day of a post timestamp such as '2020-04-01T08:00:00Z'.

    The day is the text before the first 'T', read without any time-zone
    conversion; unpadded or impossible dates give NULL.
    """
    return padded_date(day_text(col))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def date_in_name(col: Column) -> Column:
    """The 'YYYY-MM-DD' date at the start of a file name, as a DATE."""
    return padded_date(F.substring(col, 1, 10))
