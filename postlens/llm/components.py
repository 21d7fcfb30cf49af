"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest
    node of its component.

    Links point from a larger to a smaller node.  Two steps alternate: a node
    ties itself and all it points to, to the smallest of these; then a node's
    links skip to the smallest that their ends point to.  Both keep components
    together and never add links, and a long chain needs few steps.  Each
    step's links are written to the shared folder; the driver only sees
    whether every node points to a root by now.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct(), "links")
    gather = True
    while True:
        lowest = saved(edges.groupBy("node").agg(F.min("root").alias("least"), F.count("root").alias("n")), "lowest-links")
        ends = lowest.select(F.col("node").alias("root"), "least")
        if lowest.where("n > 1").isEmpty() and edges.join(ends, "root", "left_semi").isEmpty():
            return edges.union(edges.select("root", "root").distinct())
        if gather:
            tied = edges.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        else:
            tied = edges.join(ends, "root", "left").select("node", F.coalesce("least", "root").alias("root"))
        edges = saved(tied.where("node > root").distinct(), "links")
        gather = not gather
