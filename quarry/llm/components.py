"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import durable


def tangled(edges: DataFrame) -> bool:
    """If some node ``a`` is linked with two nodes ``b``, or is one itself."""
    ends = edges.selectExpr("stack(2, a, 1, 0, b, 0, 1) as (node, up, down)")
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 or up = 1 and down = 1").count() > 0


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) from links (``a``, ``b``): the smallest node of each component.

    Large-star and small-star steps alternate until only stars are left.  Each step
    takes minima before it joins, so a node with many links is no bottleneck;
    steps are written out, so lost executors cost one step at most.  Nodes that
    are only linked with themselves, or with null, don't appear.
    """
    edges = durable(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while tangled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots, "a")
        small = small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(small.select("a", "root"))
        edges = durable(small.where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
