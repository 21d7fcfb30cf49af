"""Counting, top-k and indexing operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed


def value_counts(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those reach the final merge, so there is no global sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank``.

    A ``row_number() <= k`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a group with many rows only
    ships its k best rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_consecutive_index(
    df: DataFrame, order: Sequence[Column], index: str = "index"
) -> DataFrame:
    """Add a 0-based consecutive ``index`` following a total ``order``.

    A window without partitioning would pull every row into one task.
    Instead the rows are range-partitioned and sorted, each row records its
    partition and position, the (few) partition sizes are summed into
    offsets, and each row adds its partition's offset.  The sorted, tagged
    rows are checkpointed so both uses see the same partitioning.
    """
    tagged = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition of the sorted data: bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(
            index,
            F.col("_offset") + F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33),
        )
        .drop("_part", "_pos", "_offset")
    )


def with_running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows in a
    total ``order``.

    As in :func:`with_consecutive_index`, rows are range-partitioned; each
    partition is summed on its own and then raised by the total of those
    before it.
    """
    sorted_rows = checkpointed(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted_rows.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition of the sorted data: bounded by the partition count.
    summed = sorted_rows.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(offsets), "_part")
    return summed.withColumn(name, F.col(name) + F.col("_offset")).drop("_part", "_offset")


def semi_join_small(df: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Keep rows of ``df`` whose ``key`` occurs in ``small``, a list of bounded
    size (a top-k result); it is broadcast, so ``df`` is not shuffled.  NULL
    matches NULL, as both stand for the same group."""
    wanted = small.select(F.col(key).alias("_wanted")).distinct()
    return df.join(F.broadcast(wanted), F.col(key).eqNullSafe(F.col("_wanted")), "left_semi")
