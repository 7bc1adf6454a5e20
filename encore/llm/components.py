"""Connected components of an edge table, without gathering it anywhere.

Edges are rewired towards the smallest node they can reach until every node
points straight at the smallest of its component ("large star" and "small
star" steps).  Each step is an aggregation and an equi-join, so Spark spreads
it, and each result is checkpointed, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import stable


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and itself."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = stable(around)
    else:
        around = edges  # a > b: each node with its smaller neighbours
    least = stable(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    joined = around.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return stable(out.where("a > b").distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge, component being its smallest node.

    Nodes are of any orderable type.  Edges with a null end and loops say
    nothing and are ignored (a node with only such edges is not returned);
    repeated edges count once.  An empty edge table gives an empty result.
    """
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                         (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("both"))
    pairs = stable(pairs.where("both AND a > b").select("a", "b").distinct())
    state = None
    while True:
        pairs = _star(_star(pairs, larger=True), larger=False)
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
