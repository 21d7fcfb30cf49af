"""Approximate aggregates for very large dumps: sketches instead of exact counts.

All of them are mergeable sketches, so partial aggregation combines them
map-side and a hot key costs one sketch per task, not one row per post.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog register count is 2**16: about 0.4% relative error, and exact
# (coupon mode) for small cardinalities.
DEFAULT_LG_K = 16


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, out: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per ``by`` group."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")
    return df.groupBy(*by).agg(est.alias(out))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], out: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``col`` per group, one row per probability.

    Each returned value is an input value whose rank is within
    ``N / accuracy`` of ``p * N``.
    """
    qs = F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    per_group = df.groupBy(*by).agg(qs.alias("_q"))
    return per_group.select(
        *by,
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("v"))),
    ).select(*by, F.col("col.p").alias("p"), F.col("col.v").alias(out))


def heavy_hitters(
    df: DataFrame, col: str, share: float = 0.01, slack: float = 0.005, max_tracked: int = 100000, out: str = "n_est"
) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of all rows, with
    estimated counts, from a frequent-items sketch.

    Every value with at least ``share`` of the rows is returned, none with
    less than ``share - slack``: the sketch keeps the top ``1 / (share -
    slack)`` candidates and the cut sits halfway between the two bounds.
    """
    k = int(math.ceil(1.0 / (share - slack)))
    agg = df.agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {max(max_tracked, k)})").alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    cut = (share + share - slack) / 2.0
    items = agg.select(F.explode("_top").alias("t"), "_total")
    return items.where(F.col("t.count") >= F.col("_total") * cut).select(
        F.col("t.item").alias(col), F.col("t.count").cast("double").alias(out)
    )
