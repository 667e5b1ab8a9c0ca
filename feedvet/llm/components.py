"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvet.workspace import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes in ``links`` (``a``, ``b``).

    Each round every node points its neighbours to the smallest one among them, first those above
    it and then those below, until nothing changes.  Neighbours are never gathered in one row, so a
    node with very many links is aggregated in parts.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges, before = cut_lineage(edges), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        above = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        lowest = above.groupBy("node").agg(F.min("low").alias("m"))
        below = above.join(lowest, "node").where("low <> m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        edges = cut_lineage(below.unionByName(lowest.withColumnRenamed("m", "low")).distinct())
    return edges.select("node", F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
