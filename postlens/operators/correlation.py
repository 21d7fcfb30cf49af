"""Correlation of two columns, by value and by rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import with_running_total
from postlens.session import checkpointed


def mean_ranks(counts: DataFrame, value: str, n: str = "n") -> DataFrame:
    """``value, rank``: the mean rank, from 1, of the rows holding each value.

    ``counts`` holds how many rows (``n``) have a value; a value may be in
    several rows of it, such as one for each group.
    """
    per_value = counts.groupBy(value).agg(F.sum(n).alias("_n"))
    total = with_running_total(per_value, [F.asc(value)], "_n", "_upto")
    return total.select(value, (F.col("_upto") - (F.col("_n") - 1) / F.lit(2.0)).alias("rank"))


def _weighted(x: Column, y: Column, n: Column) -> Column:
    """Pearson's coefficient of centred values, each pair standing for ``n``
    rows; NULL if either does not vary."""
    spread = F.sqrt(F.sum(n * x * x)) * F.sqrt(F.sum(n * y * y))
    return F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.sum(n * x * y) / spread)))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``n, pearson, spearman`` over the rows where both are set.

    Equal pairs are counted first: a value that most rows share, such as 0, is
    then one row for each value of the other column.  Ranks come from sorted
    distinct values, so no task ever sorts all rows.
    """
    pairs = checkpointed(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y).agg(F.count(F.lit(1)).alias("n")))
    mean = pairs.agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col(x)) / F.sum("n")).alias("x"), (F.sum(F.col("n") * F.col(y)) / F.sum("n")).alias("y")
    ).collect()[0]
    ranked = pairs.join(mean_ranks(pairs, x).withColumnRenamed("rank", "_rx"), x).join(mean_ranks(pairs, y).withColumnRenamed("rank", "_ry"), y)
    middle = ((mean["n"] or 0) + 1) / 2
    return ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        _weighted(F.col(x) - F.lit(mean["x"]).cast("double"), F.col(y) - F.lit(mean["y"]).cast("double"), F.col("n")).alias("pearson"),
        _weighted(F.col("_rx") - middle, F.col("_ry") - middle, F.col("n")).alias("spearman"),
    )
