"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for each node that has an edge: columns node, root.

    ``edges`` has the long columns a and b. Every pass hooks each node's neighbours to its smallest one,
    first those above the node, then those below, until every component is a star. A pass is a partial
    minimum and a join, so a node with very many edges is no single task's work.
    """
    up = keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # One row: how many edges there are and a checksum of them.
        now = up.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = up.unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a")
        up = keep(down.select("a", F.col("low").alias("b")).unionByName(
            down.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
    return up.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        up.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
