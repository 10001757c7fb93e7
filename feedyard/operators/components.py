"""Connected components of a large graph with DataFrames.

Implements the alternating large-star / small-star algorithm of Kiveris et
al. ("Connected Components in MapReduce and Beyond", SoCC 2014), which
converges in O(log^2 n) rounds and keeps every step a group-by or a join.
Each round's edges are checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor recomputes one round only.  All joins
sort and merge: a broadcast would gather edges in the driver's memory, where
those of several rounds add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import reliable_checkpoint


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = sym.join(m.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    lower = sym.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    j = lower.join(m.hint("merge"), "u")
    out = j.select(F.col("v").alias("u"), "m").unionByName(j.select("u", "m").distinct())
    return out.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each node to the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (any
    direction).  Returns ``node, root``.
    """
    e = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") != F.col("v")).distinct()
    e = reliable_checkpoint(e)
    if e.isEmpty():
        return nodes.select("node", F.col("node").alias("root"))
    while True:
        e = reliable_checkpoint(_small_star(_large_star(e)))
        # Small-star edges point from a node to a smaller one.  When every node
        # points to one other only, and no node both points and is pointed to,
        # the edges form stars: whole components centred on their least nodes.
        torn = e.groupBy("u").count().where("count > 1").select("u")
        if torn.unionByName(e.select(F.col("v").alias("u")).intersect(e.select("u"))).isEmpty():
            break
    return nodes.join(e.hint("merge"), nodes["node"] == e["u"], "left").select("node", F.coalesce("v", "node").alias("root"))
