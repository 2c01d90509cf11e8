"""Connected components of a large graph, in few rounds.

Edges are rewritten by alternating star steps until they stop changing: every
node links its larger neighbours to its smallest one, then its smaller
neighbours to the smallest. Each component ends as a star around its smallest
node. A chain of n nodes takes about log(n) rounds. Neighbours are never
collected: a step is an aggregate and a join, whose skewed keys adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.session import materialize


def _link(edges: DataFrame, both_ways: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` to the smallest node around it."""
    least = both_ways.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    pairs = edges.join(least, "u")
    moved = pairs.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
    if not larger:  # the node itself moves too
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``node`` and ``component``, the smallest node linked to it by any chain of edges.

    Nodes may be of any type that sorts. A node whose only edges lead to itself
    doesn't appear in the result; edges with a null end are ignored.
    """
    pairs = edges.select(F.col(source).alias("u"), F.col(target).alias("v")).where("u != v")
    links = materialize(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        upward = _link(both.where("v > u"), both, larger=True)
        links = materialize(_link(upward, upward, larger=False))
        # Unchanged edges have the same count and the same sum of hashes.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
