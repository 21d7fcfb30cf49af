"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / size`` times in the mix.
These expectations are summed along the source, one random offset is added,
and a document is taken once for each whole number its step crosses.  The
order is by size, so that each stretch of the order has its share of long and
short documents and the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.documents import NULL_ID, document_key, fingerprint, id_order
from postlens.session import new_output_dir

#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)

#: Words of the mix as a share of the words there are.
BUDGET = 1.5

#: No source is repeated more often than this.
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Words of ``text``: runs of anything but ASCII white space (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources share ``budget`` times all words by weight; a target stops at
    ``max_repeats`` times its source and the excess goes to the others by
    weight.  All stopped sources come first when ordered by size for weight,
    so running sums over that order give the level of the rest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight")
    ).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, onwards = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * F.lit(float(budget))
    level = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levels = ranked.withColumn("level", level)
    # The first source that is not stopped sets the level for all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    return levels.withColumn("open", open_level.over(everything)["level"]).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("open") * F.col("weight")), "limit").alias("target")
    )


def _offset(source: Column, seed: int) -> Column:
    """A random number from 0 to 1 for each source and seed, in steps of 2^-20."""
    return F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = 17,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` per row,
    and the columns in ``keep``.

    ``copies`` is how often the mix takes the document and ``taken`` the words
    that makes.  A NULL source is a source, after all others; NULL text has no
    words; rows repeating an id are sampled like any others.  The same rows
    and seed give the same plan.
    """
    rows = docs.select(
        id_order(id_col).alias("ord"), F.col(f"`{source_col}`").alias("source"), word_count(F.col(f"`{text_col}`")).alias("size"), *keep
    )
    kept = rows.columns[3:]
    spark, path = docs.sparkSession, new_output_dir(docs.sparkSession, "mixing-order")
    # One global order; a row's place is its number within its task plus the rows of the source in earlier tasks.
    order = ["source", "size", "ord"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    parts = placed.groupBy("source", "task").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")
    )
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        F.col("source").alias("_source"), F.col("task").alias("_task"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, max_repeats)
    shares = targets.withColumnRenamed("source", "_of")
    counted = placed.join(shifts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task"))).join(
        shares, F.col("source").eqNullSafe(F.col("_of"))
    )
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rank, offset = F.col("place") + F.col("shift"), _offset(F.col("source"), seed)
    copies = F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset)
    return counted.withColumn("copies", copies).select(
        F.when(F.col("ord") != NULL_ID, F.col("ord")).alias("doc_id"),
        "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *kept,
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its plan says, with
    all its columns.  Rows equal in id, text and source share the copies that
    they got together, rounded at random."""
    source = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(""))
    key = fingerprint(F.concat(document_key(id_col, text_col), source.cast("binary")))
    plan = mixing_plan(docs, id_col, text_col, source_col, keep=[key.alias("row_key")], **options)
    shares = plan.groupBy("row_key").agg((F.sum("copies") / F.count(F.lit(1))).alias("share")).where("share > 0")
    times = F.floor(shares["share"] + F.rand(1)).cast("int")
    # Columns are taken by the table they come from, as names may clash.
    copies = F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias("_copy")
    packed = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    return docs.join(shares, key == shares["row_key"]).select(packed, copies).select("row.*")
