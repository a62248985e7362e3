"""Groups of rows that are linked over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (columns ``a`` and ``b`` of one type) is linked to, over any number of steps.

    Alternates two steps until nothing changes: every id passes the smallest id next to it on to
    its larger neighbours, then to its smaller ones. Rounds grow with the logarithm of the longest
    chain. Returns ``id`` and ``group_id`` for the ids that are not the smallest of their group.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        down = edges.join(low, "a")
        edges = down.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        before = state
