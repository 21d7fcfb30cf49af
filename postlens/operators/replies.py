"""Conversations: posts that replies tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.predicates import well_formed
from postlens.operators.components import connected_components
from postlens.operators.tables import numeric_id
from postlens.session import checkpointed


def reply_conversations(df: DataFrame) -> DataFrame:
    """``status_id, conversation_id, n_posts`` for every post with a numeric
    id and well-formed timestamps.

    Replies are followed in both directions and through posts that the table
    does not hold.  A conversation is named after its smallest id, held or
    not; ``n_posts`` counts the posts held.  Every version of a post adds its
    link, but a post is one row.
    """
    rows = df.where(well_formed()).select(
        numeric_id("status_id").alias("status_id"), numeric_id("reply_to_status_id").alias("replied")
    )
    rows = rows.where("status_id IS NOT NULL")
    components = connected_components(rows, "status_id", "replied").withColumnRenamed("node", "status_id")
    named = rows.select("status_id").distinct().join(components, "status_id", "left")
    posts = checkpointed(named.select("status_id", F.coalesce("component", "status_id").alias("conversation_id")))
    sizes = posts.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n_posts"))
    return posts.join(sizes, "conversation_id").select("status_id", "conversation_id", "n_posts")
