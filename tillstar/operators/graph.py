"""Connected components of a graph held as an edge list.

Each round runs the two steps of the large-star, small-star method: every node
hands its larger neighbours to the smallest node it knows, then its smaller
ones. Chains shrink by more than half a round, so even a path through the whole
graph takes few rounds. The steps are aggregates with map-side combine and joins
that Spark can split, so a node with a third of all edges does no harm. Every
round is cut with ``checkpoint()`` in the session's checkpoint folder. The search
ends as soon as every component is a star around its smallest node, which one
aggregate tells; each further round would leave the driver with plans to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one edge, to a ``v`` that is no other edge's ``u``."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.max((F.col("up") + F.col("down") > 1) & (F.col("up") > 0))).first()[0]


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge, the component being its smallest node.

    Edges with a null end are ignored; an edge from a node to itself makes it a
    component of its own.
    """
    e = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                     (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("whole")) \
        .filter("whole").drop("whole").distinct().checkpoint()
    loops = e.filter("u = v").select("u", "v")
    e = e.filter("u > v")
    while not _are_stars(e):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = small.unionByName(nearest.withColumnRenamed("m", "v")).distinct().checkpoint()
    centres = e.select(F.col("v").alias("u"), "v")
    return e.unionByName(centres).unionByName(loops).groupBy(F.col("u").alias("node")) \
        .agg(F.min("v").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` id of its component.

    ``edges`` holds (left, right) pairs; nulls are ignored. Each right-hand
    node links its left-hand nodes to the smallest of them, so a node shared by
    many gives one edge each instead of one per pair. Returns ``(left, component)``.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna()
    hub = e.groupBy("r").agg(F.min("l").alias("hub"))
    linked = connected_components(e.join(hub, "r").select("l", "hub"), "l", "hub")
    return linked.withColumnRenamed("node", left)
