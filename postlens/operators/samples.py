"""Fair, repeatable samples of every group of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.joins import join_checked
from postlens.operators.ranking import top_k_per_group


def _draw(columns: list[str], seed: int) -> Column:
    """A number drawn by the whole row: 128 random-looking bits that depend on
    every value, and on which values are NULL, and on ``seed``."""
    cells = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    return F.struct(*[F.xxhash64(F.lit(seed), F.lit(half), *cells).alias(f"h{half}") for half in (0, 1)])


def group_samples(df: DataFrame, group: str, size: int, seed: int = 0) -> DataFrame:
    """``size`` different rows of each ``group`` (NULL is one), or all it has.

    Every row draws a number and the smallest of each group win.  Tasks can
    find theirs alone, so the sample does not depend on how rows are spread,
    ordered or repeated, nor on other groups, and a larger one contains a
    smaller one.  Only the drawn numbers are shuffled; whole rows move once
    they have won.
    """
    drawn = df.withColumn("_draw", _draw(df.columns, seed))
    tickets = drawn.select(F.col(group).alias("_group"), "_draw").distinct()
    winners = top_k_per_group(tickets, ["_group"], [F.asc("_draw")], size, "_place").select("_draw")
    return join_checked(drawn, winners, ["_draw"]).select(*df.columns).distinct()
