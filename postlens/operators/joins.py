"""Joins that stay balanced when one key holds a large share of the rows.

``join_checked`` broadcasts a small side after counting it.  When the side
is too large to broadcast, ``join_split_hot_keys`` finds the hot keys of the
large side with a frequent-items sketch and spreads each over several tasks:
rows of a hot key get a salt, and the other side's rows for that key are
copied once per salt value.  Only hot keys are copied, and there are at most
``1 / hot_share`` of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for broadcasting a checked side (rows of a few hundred bytes).
DEFAULT_MAX_BROADCAST_ROWS = 100_000

# A key is hot when it holds at least this share of the large side's rows.
DEFAULT_HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Values of ``key`` holding at least ``share`` of ``df``'s rows (a
    frequent-items sketch; at most ``1 / share`` values are returned)."""
    k = int(math.ceil(1.0 / share))
    row = df.agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {max(10000, 10 * k)})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    ).collect()[0]
    if not row["top"]:
        return []
    return [t["item"] for t in row["top"] if t["item"] is not None and t["count"] >= share * row["total"]]


def join_split_hot_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    salts: int = 32,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Shuffle join on ``key`` with hot keys of ``big`` split over ``salts``
    tasks.  ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept)."""
    hot = hot_keys(big, key, hot_share)
    if not hot:
        return big.join(small, [key], how)
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(F.lit(0))
    )
    salted_small = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    ).withColumn("_salt", F.col("_salt").cast("long"))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``small`` into ``big``, broadcasting ``small`` only after counting
    its rows: within ``max_rows`` it is sent to every task and ``big`` is not
    shuffled (so a hot key of ``big`` stays where it is).  Above it, a
    shuffle join with hot keys split (single-column keys), or left to
    adaptive execution's skew handling (composite keys)."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    if len(on) == 1 and how in ("inner", "left"):
        return join_split_hot_keys(big, small, on[0], how)
    return big.join(small, list(on), how)
