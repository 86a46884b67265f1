"""Connected components of a large link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import Workspace


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node (only the larger ones, or all smaller ones) to its smallest neighbour."""
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in a link.

    ``links`` has the non-null columns ``a`` and ``b``, both numbers or both texts.  Each round pulls
    nodes closer to the smallest node they reach, with joins and minimum
    aggregates only, so no task or group holds a whole component.  Rounds grow
    with the logarithm of the longest chain.  Nodes without a link are absent.
    """
    workspace = Workspace(links.sparkSession)
    stars = workspace.written("links", links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        stars = workspace.written("links", _contract(_contract(stars, True), False))
    pairs = stars.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    roots = pairs.select(F.col("component").alias("node"), "component").distinct()
    return pairs.union(roots)
