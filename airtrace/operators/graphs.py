"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.sources.work_tables import scratch, stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to every edge (u, v) the smallest v that u is linked to."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    Alternates two steps that hang nodes under smaller ones (large-star and small-star)
    until every component is a star around its smallest node, in a number of rounds
    that grows with the logarithm of the graph. Only a count and a checksum of the
    edges reach the driver. Nodes may be of any type that has an order. Loops and edges with a NULL end are ignored.
    """
    with scratch(edges.sparkSession, "edges") as store:
        edges = store(edges.where(F.col(a) != F.col(b))
                      .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
        seen = None
        while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != seen:
            seen = state
            both = edges.union(edges.select("v", "u"))
            large = (_with_least(both).where("v > u")
                     .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
            small = _with_least(large)
            small = small.select("u", F.col("least").alias("v")).union(
                small.where("v != least").select("v", "least"))
            edges = store(small.distinct())
        return stored(edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
            edges.select("v", "v").distinct()), "components")
