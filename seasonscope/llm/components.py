"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def _to_least(pairs: DataFrame) -> DataFrame:
    """Join every (node, other) row with the least node among the node and its others."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b); the component is
    its smallest id.

    Each round points the larger neighbours of a node at its least neighbour, then
    its smaller ones, until every node points at the least of its component. The
    number of rounds grows with the logarithm of the longest path.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        larger = (_to_least(both).where("other > node AND other != least")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _to_least(larger)
        edges = saved(smaller.where("other != least").select(F.col("other").alias("a"), F.col("least").alias("b"))
                      .unionByName(smaller.select(F.col("node").alias("a"), F.col("least").alias("b")))
                      .distinct(), "links")
