"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyard.llm.common import written


def _lowest_neighbour(edges: DataFrame, node: str, other: str) -> DataFrame:
    return edges.groupBy(node).agg(F.least(F.min(other), F.col(node)).alias("low"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another.

    Large-star and small-star steps alternate until the links no longer change;
    the number of steps grows with the logarithm of the longest path. A node's
    neighbours are only ever reduced to their minimum, never gathered. Links may
    repeat and may join a node to itself; an empty table gives no rows.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi != lo").distinct()
    pairs = written(pairs, "links")
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct())
        before = now
        both = pairs.union(pairs.select("lo", "hi")).toDF("u", "v")
        large = (both.join(_lowest_neighbour(both, "u", "v"), "u").where("v > u")
                 .select(F.col("v").alias("hi"), F.col("low").alias("lo")).distinct())
        small = large.join(_lowest_neighbour(large, "hi", "lo"), "hi")
        pairs = written(small.select("hi", F.col("low").alias("lo"))
                        .union(small.where("lo != low").select(F.col("lo").alias("hi"), "low")).distinct(), "links")
