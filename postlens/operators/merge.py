"""A post table keyed by ``status_id`` that deliveries are merged into.

The table is Parquet, partitioned by a hash bucket of the key.  A merge first
drops delivered rows that the stored ones equal or beat.  It then reads only the
buckets that the others touch (the bucket list is at most ``buckets`` rows, so it
is broadcast and prunes the scan), picks one winner per key among old and new
rows, stages the result, and overwrites just those bucket folders.  The winner
rule is a maximum, so merging the same delivery again changes nothing, and
writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.tables import counter_value, is_post_candidate, latest_per_key
from postlens.schema import POST_COLUMNS
from postlens.session import checkpointed
from postlens.sources.buckets import BucketedTable

# Deliveries from dump files win over rows of the post table on the same day.
ORIGIN_RANK = {"tweets": 0, "dump": 1}

MERGED_COLUMNS = list(POST_COLUMNS) + ["dump_date", "origin"]


def upsert_order() -> list[Column]:
    """Latest dump day, then dump deliveries, then larger favourites."""
    rank = F.when(F.col("origin") == "dump", F.lit(ORIGIN_RANK["dump"])).otherwise(F.lit(ORIGIN_RANK["tweets"]))
    return [F.col("dump_date"), rank, counter_value(F.col("favourites_count"))]


def as_delivery(df: DataFrame, origin: str) -> DataFrame:
    """Candidate rows of one origin: numeric ids and well-formed timestamps."""
    return df.where(is_post_candidate()).select(*POST_COLUMNS, "dump_date", F.lit(origin).alias("origin"))


def winners(rows: DataFrame) -> DataFrame:
    """One row per ``status_id`` by :func:`upsert_order`, then the greater row."""
    return latest_per_key(rows, ["status_id"], upsert_order(), MERGED_COLUMNS)


class KeyedPostTable:
    """Merge target keyed by ``status_id``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = BucketedTable(spark, path, ["status_id"], buckets)

    def read(self) -> DataFrame:
        return self.table.read().select(*MERGED_COLUMNS)

    def _news(self, delivery: DataFrame) -> DataFrame:
        """Rows of ``delivery`` that may replace a stored row or have none.

        Stored rows are compared by their rank and a digest, so their text is
        not sent around.
        """
        def judged(rows: DataFrame, *columns: str) -> DataFrame:
            digest = F.unhex(F.sha2(F.to_json(F.struct(*MERGED_COLUMNS)), 256))
            rank = F.struct(*(o.alias(f"_o{i}") for i, o in enumerate(upsert_order())))
            return rows.select(*columns, rank.alias("_rank"), digest.alias("_digest"))

        new = judged(delivery, *MERGED_COLUMNS).alias("new")
        stored = judged(self.read(), "status_id").alias("stored")
        same = (F.col("stored._rank") == F.col("new._rank")) & (F.col("stored._digest") == F.col("new._digest"))
        beaten = (F.col("stored._rank") > F.col("new._rank")) | same
        return new.join(stored, (F.col("stored.status_id") == F.col("new.status_id")) & beaten, "left_anti").select(*MERGED_COLUMNS)

    def merge(self, delivery: DataFrame) -> None:
        """Insert new posts and replace matched ones where the delivery wins."""
        new = winners(delivery.select(*MERGED_COLUMNS))
        if not self.table.exists():
            self.table.replace(new)
            return
        # The news feed both the bucket list and the merge: compute them once.
        new = checkpointed(self._news(new))
        if new.isEmpty():
            return
        old = self.table.read_touched(self.table.with_bucket(new))
        # A key has two rows at most, so they are sent to their bucket's task as they are and judged there.
        both = self.table.by_bucket(old.select(*MERGED_COLUMNS).unionByName(new))
        self.table.replace(latest_per_key(both, ["bucket", "status_id"], upsert_order(), both.columns), placed=True)


def merge_deliveries(table: KeyedPostTable, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Merge each delivery in turn and return the table."""
    for d in deliveries:
        table.merge(d)
    return table.read()
