"""Exact duplicates through an extendible-hash index kept on shared files.

The index has one entry per distinct text.  Its directory is doubled until no
bucket that can still be split is overfull: a full bucket takes one more
leading bit of the hash, the others stay as they are, so growth never moves
every entry.  Each task owns whole buckets, that is, ranges of the hash; texts
whose hashes collide share a chain there and are told apart by their bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.documents import id_order
from postlens.session import new_output_dir

#: Entries a bucket holds before it is split.
BUCKET_ENTRIES = 10_000

HASH_BITS = 63


def without_white_space(text: Column) -> Column:
    """``text`` (NULL: empty) without its ASCII white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _slot(body: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(body), 1)


def bucket_directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """``prefix, depth, bucket``: the bucket of every leading-bits prefix of
    the hash, after doubling the directory until all buckets fit."""
    rows = entries.count()
    bits = min(HASH_BITS, 4 + max(0, math.ceil(math.log2(max(1, rows / bucket_entries)))))
    prefixes = entries.groupBy(F.shiftright("slot", HASH_BITS - bits).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
    levels = prefixes.select("prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(prefix, {bits} - depth)")
    )
    sizes = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fitting = levels.join(sizes, ["depth", "bucket"]).where((F.col("held") <= bucket_entries) | (F.col("depth") == bits))
    least = F.min(F.struct("depth", "bucket"))
    return fitting.groupBy("prefix").agg(least.alias("b")).select("prefix", "b.depth", "b.bucket", F.lit(bits).alias("bits"))


def build_text_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Write the index of ``docs`` and return it: ``depth, bucket, slot,
    text_sha256, keep, group_size``, one row per distinct text, sorted within
    the files of the task that owns the bucket.

    Texts are equal when they are identical without ASCII white space.
    ``keep`` is the sortable id of the row with the longest original text,
    then the smallest id (a NULL id only if there is no other).
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.length(text).alias("size"), without_white_space(text).alias("body")
    )
    # Grouping by the text itself compares bytes; copies are combined before they are shuffled.
    chained = rows.groupBy(_slot(F.col("body")).alias("slot"), "body", "size").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n")
    )
    best = F.min(F.struct((-F.col("size")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id"))
    entries = (
        chained.select("slot", F.sha2("body", 256).alias("text_sha256"), "size", "id", "n")
        .groupBy("slot", "text_sha256")
        .agg(best.alias("best"), F.sum("n").alias("group_size"))
        .select("slot", "text_sha256", F.col("best.id").alias("keep"), "group_size")
    )
    spark = docs.sparkSession
    unsorted, path = new_output_dir(spark, "text-entries"), new_output_dir(spark, "text-index")
    entries.write.parquet(unsorted)
    entries = spark.read.parquet(unsorted)
    directory = bucket_directory(entries, bucket_entries)
    bits = directory.agg(F.max("bits")).collect()[0][0] or 0
    (
        entries.withColumn("prefix", F.shiftright("slot", HASH_BITS - bits))
        .join(directory.drop("bits"), "prefix")
        .drop("prefix")
        .repartition("depth", "bucket")
        .sortWithinPartitions("depth", "bucket", "slot")
        .write.parquet(path)
    )
    return spark.read.parquet(path)


def judge_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts (see ``build_text_index``) one row is kept.  NULL text is
    empty text; when rows repeat an id with the same text, one of them is
    kept.  Other columns are ignored.
    """
    index = build_text_index(docs, id_col, text_col, bucket_entries)
    body = without_white_space(F.col(f"`{text_col}`"))
    size = F.length(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), size.alias("size"), body.alias("body")).select(
        "doc_id", "size", _slot(F.col("body")).alias("slot"), F.sha2("body", 256).alias("text_sha256")
    )
    found = rows.join(index.select("slot", "text_sha256", "keep", "group_size"), ["slot", "text_sha256"])
    # Rows may repeat an id: number them, the longest text first.
    turn = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("size")))
    return found.select(
        "doc_id",
        F.col("keep").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep")) & (turn == 1)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per distinct text, chosen as in ``judge_copies``,
    with all columns."""
    index = build_text_index(docs, id_col, text_col).select(id_order("keep").alias("_keep"), "text_sha256")
    order, text = id_order(id_col), F.col(f"`{text_col}`")
    # Ids come first: the texts move once, and rows repeating an id are already together.
    rows = docs.withColumn("_keep", order).join(index.withColumnRenamed("text_sha256", "_sha"), "_keep")
    rows = rows.where(F.sha2(without_white_space(text), 256) == F.col("_sha"))
    turn = F.row_number().over(Window.partitionBy("_keep", "_sha").orderBy(F.desc(F.length(text))))
    return rows.withColumn("_turn", turn).where("_turn = 1").select(*(f"`{c}`" for c in docs.columns))
