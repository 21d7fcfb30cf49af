"""What a delivery changes in the stored posts, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.tables import latest_version
from postlens.schema import POST_COLUMNS


def delivery_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``status_id, change, changed_columns`` for every delivered post.

    The latest version of the post on each side counts.  ``change`` is
    ``new``, ``changed`` or ``same``; values are equal only if all their
    characters are, and NULL only equals NULL.  Stored posts outside the
    delivery are dropped before their versions are compared.
    """
    new = latest_version(delivered)
    touched = stored.join(delivered.select("status_id").distinct(), "status_id", "left_semi")
    old = latest_version(touched).select(F.col("status_id").alias("_id"), F.struct(*POST_COLUMNS).alias("_old"))
    differing = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in POST_COLUMNS])
    known = F.col("_id").isNotNull()
    compared = new.join(old, F.col("status_id") == F.col("_id"), "left").select(
        "status_id", known.alias("known"), F.when(known, F.array_compact(differing)).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    )
    change = F.when(~F.col("known"), "new").when(F.size("changed_columns") > 0, "changed").otherwise("same")
    return compared.select("status_id", change.alias("change"), "changed_columns")
