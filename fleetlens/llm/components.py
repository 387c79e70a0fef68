"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until every node hangs directly below the smallest of
    its component.  In the first, the larger neighbours of a node move to the
    smallest one; in the second, its smaller neighbours do.  Both are a grouped
    minimum and a join, so a node with very many edges is never gathered in
    one place.  Edges with a missing end and loops are ignored.
    """
    pairs = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "edges")
    while not _is_settled(pairs):
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")) \
            .union(pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(lowest, "u") \
            .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo")).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = staged(smaller.union(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "edges")
    tops = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(tops)


def _is_settled(pairs: DataFrame) -> bool:
    """Whether every node has one lower neighbour at most, which itself has none."""
    roles = pairs.select(F.col("hi").alias("node"), F.lit(1).alias("above")) \
        .union(pairs.select(F.col("lo").alias("node"), F.lit(0).alias("above")).distinct())
    return roles.groupBy("node").agg(F.sum("above").alias("above"), F.count(F.lit(1)).alias("roles")) \
        .where("above > 1 or (above = 1 and roles > 1)").isEmpty()
