"""Row predicates used to filter and audit post rows.

All comparisons are case-sensitive.  A predicate over a NULL value is not
true: ``where`` drops the row and ``count_if`` does not count it.  The
predicates are plain comparisons, so simple ones (equality, prefix) reach the
Parquet scan as pushed filters; wrap one in :func:`is_true` before negating
it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.dates import post_day
from postlens.functions.numbers import lenient_int

# LIKE pattern of a well-formed dump timestamp: '-', '-', 'T', ':', ':' in order, ending 'Z'.
TIMESTAMP_SHAPE = "%-%-%T%:%:%Z"

# Marker of a client name that slid into another column.
CLIENT_MARKER = "Twitter"


def is_true(cond: Column) -> Column:
    """``cond`` with NULL read as false, safe to negate."""
    return F.coalesce(cond, F.lit(False))


def well_formed(*columns: str) -> Column:
    """Every listed timestamp column is LIKE '%-%-%T%:%:%Z' (no digit checks)."""
    cols = columns or ("created_at", "account_created_at")
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).like(TIMESTAMP_SHAPE)
    return cond


def in_year(col: str = "created_at", year: int = 2020) -> Column:
    """The timestamp text starts with '<year>-'."""
    return F.col(col).startswith(f"{year}-")


def has_valid_day(col: str = "created_at") -> Column:
    """The text before the first 'T' is a zero-padded real date."""
    return post_day(F.col(col)).isNotNull()


def equals(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def in_values(col: str, values: Iterable[str]) -> Column:
    return F.col(col).isin(list(values))


def has_text(col: str = "text") -> Column:
    return F.col(col).isNotNull()


def ends_with(col: str, suffix: str) -> Column:
    return F.col(col).endswith(suffix)


def starts_with(col: str, prefix: str) -> Column:
    return F.col(col).startswith(prefix)


def code_equals(col: str, number: int) -> Column:
    """The column, read as a lenient integer, equals ``number``."""
    return lenient_int(F.col(col)) == F.lit(number)


def shifted_user() -> Column:
    """A client name sits in ``user_id``: the row's columns slid left."""
    return starts_with("user_id", CLIENT_MARKER)


def shifted_source(year_prefix: str = "20") -> Column:
    """A client name in ``source`` while ``created_at`` lacks the year prefix."""
    return (
        F.col("source").startswith(CLIENT_MARKER)
        & F.col("created_at").isNotNull()
        & ~F.col("created_at").startswith(year_prefix)
    )


def shifted_retweet(year: int = 2020) -> Column:
    """A client name in ``is_retweet`` while ``created_at`` is not of ``year``."""
    return (
        F.col("is_retweet").startswith(CLIENT_MARKER)
        & F.col("created_at").isNotNull()
        & ~F.col("created_at").startswith(f"{year}-")
    )


def country_without_year(code: str = "BR", year: int = 2020) -> Column:
    """The country is ``code`` but the timestamp is present and not of ``year``."""
    return (
        (F.col("country_code") == code)
        & F.col("created_at").isNotNull()
        & ~F.col("created_at").startswith(f"{year}-")
    )
