"""Connected components of any link table, as Spark joins and minima.

Every round each node picks, from itself and its neighbours, the one that a
random order of this round puts first, and merges into it.  On average a fixed
share of the nodes disappears, whatever the shape of the graph, so chains of
any length end after few rounds.  The picks of all rounds are then followed
back to front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import new_output_dir


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _drawn(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("draw"), F.col(node).alias("node"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that is linked to another one:
    ``component`` is the smallest node that links of any direction lead to.

    NULL nodes and links from a node to itself link nothing.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = _saved(pairs.union(pairs.select("b", "a")).distinct(), "links")
    picks: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(picks)
        first = edges.groupBy("a").agg(F.min(_drawn("b", turn)).alias("other"))
        pick = _saved(first.select("a", F.least("other", _drawn("a", turn))["node"].alias("into")), "merged-nodes")
        picks.append(pick)
        merged = edges.join(pick, "a").select("b", F.col("into").alias("from"))
        merged = merged.join(pick.withColumnRenamed("a", "b"), "b").select(F.col("from").alias("a"), F.col("into").alias("b"))
        edges = _saved(merged.where("a <> b").distinct(), "links")
    if not picks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = picks.pop()
    while picks:
        later = last.select(F.col("a").alias("into"), F.col("into").alias("end"))
        last = picks.pop().join(later, "into", "left").select("a", F.coalesce("end", "into").alias("into"))
    ends = _saved(last, "merged-nodes")
    smallest = ends.groupBy("into").agg(F.min("a").alias("component"))
    return ends.join(smallest, "into").select(F.col("a").alias("node"), "component")
