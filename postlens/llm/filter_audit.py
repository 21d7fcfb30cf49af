"""How quality filters interact: what each removes in every order of applying
them, and what it removes alone.

A document only matters through the set of filters that it fails.  Each such
set maps to one big integer with a 64-bit field for every step of every order:
1 where the step removes the document.  Adding these integers counts all steps
at once, and no field can overflow into the next.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.documents import fingerprint, id_order

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
FIELD_BYTES = 8

AUDIT_SCHEMA = (
    "part STRING, filter_order STRING, step INT, kept BIGINT, removed BIGINT, redundant BIGINT, "
    "unique_fails BIGINT, good_lost BIGINT, toxic_lost BIGINT, shapley BIGINT"
)


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: the text has under 200 words; under half of its words are
    different; over 3% of its characters are A to Z; it holds one of
    ``#$%&*|``."""
    # The one-element array keeps the words, which would else be split for each use.
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    by_words = F.transform(
        F.array(counts),
        lambda n: F.when(n["all"] < 200, 1).otherwise(0) + F.when(100 * n["distinct"].cast("long") < 50 * n["all"].cast("long"), 2).otherwise(0),
    )[0]
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.length(text).cast("long")
    return by_words + F.when(capitals, 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic, n``: documents by language, set of failed
    filters (a bit each) and label.

    Copies are combined by text before anything else, so a text that a third
    of all documents share is a few rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        id_order("doc_id").alias("ord"), F.coalesce("lang", F.lit("")).alias("part"), fingerprint(text).alias("body"), text_failures(text).alias("failed")
    )
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("ord")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    marked = rows.join(marks, "ord", "left").fillna(False, ["good", "toxic"])
    groups = marked.groupBy("body", "failed", "part", "good", "toxic").agg(F.min("ord").alias("first"), F.count(F.lit(1)).alias("n"))
    # Of all rows with one text, the first passes the last filter and the others fail it.
    turn = F.row_number().over(Window.partitionBy("body").orderBy("first", "part", "good", "toxic"))
    passing = F.when(F.col("turn") == 1, 1).otherwise(0).cast("long")
    split = F.array(
        F.struct(F.col("failed"), passing.alias("n")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - passing).alias("n"))
    )
    return (
        groups.withColumn("turn", turn)
        .select("part", "good", "toxic", F.explode(split).alias("s"))
        .where("s.n > 0")
        .groupBy("part", "s.failed", "good", "toxic")
        .agg(F.sum("s.n").alias("n"))
    )


def packed_steps(failed: int) -> int:
    """A field for each of ``STEPS``: 1 where a document that fails these
    filters is removed."""
    packed = 0
    for i, (order, step) in enumerate(STEPS):
        fails = [failed >> FILTERS.index(f) & 1 for f in order]
        if fails[step] and not any(fails[:step]):
            packed |= 1 << (8 * FIELD_BYTES * i)
    return packed


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of packed integers, by order and step."""
    fields = np.frombuffer(total.to_bytes(FIELD_BYTES * len(STEPS), "little"), "<u8")
    return fields.astype(np.int64).reshape(len(ORDERS), len(FILTERS))


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its few rows of ``failure_counts``."""
    packed = {failed: packed_steps(int(failed)) for failed in counts["failed"].unique()}
    sums = {"all": 0, "good": 0, "toxic": 0}
    for row in counts.itertuples():
        value = int(row.n) * packed[row.failed]
        sums["all"] += value
        sums["good"] += value * bool(row.good)
        sums["toxic"] += value * bool(row.toxic)
    removed, good, toxic = (unpacked(sums[k]) for k in ("all", "good", "toxic"))
    letter = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    failing = np.array([counts.loc[counts["failed"] // 2**i % 2 == 1, "n"].sum() for i in range(len(FILTERS))], np.int64)
    alone = np.array([counts.loc[counts["failed"] == 2**i, "n"].sum() for i in range(len(FILTERS))], np.int64)
    shapley = np.array([removed[letter == i].sum() for i in range(len(FILTERS))], np.int64)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": [order for order, _ in STEPS],
            "step": [step + 1 for _, step in STEPS],
            "kept": (int(counts["n"].sum()) - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[letter] - removed).ravel(),
            "unique_fails": alone[letter].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": shapley[letter].ravel(),
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language (NULL: ''), order of the five filters and step.

    The filters are those of ``text_failures`` (A to D) and E: another
    document with a smaller id has the same text, whatever its language.
    ``kept``: documents left after the step; ``removed``: removed by it, of
    which ``good_lost`` and ``toxic_lost`` have that label; ``redundant``:
    failing its filter but removed before; ``unique_fails``: failing only its
    filter; ``shapley``: removed by its filter, summed over all orders.

    NULL text is empty text.  Rows that repeat an id count as documents of
    their own, one of them the first.  Documents without a label, or with a
    NULL one, are neither good nor toxic; of repeated labels any 1 counts.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_audit_part, AUDIT_SCHEMA)
