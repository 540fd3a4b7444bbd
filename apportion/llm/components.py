"""Connected components of a large, sparse graph, by alternating star steps.

Each step is a grouping and a join on single nodes.  A node with very many
neighbours costs one row per neighbour, and its smallest neighbour is found with
partial aggregation, so a hub never gathers in one task.  The number of rounds
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import written

#: Links that one task writes at least, if there are so many.
ROWS = 500_000


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge from either end, made in one pass."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("other")),
                   F.struct(F.col("v").alias("node"), F.col("u").alias("other")))
    return edges.select(F.explode(ends).alias("e")).select("e.*")


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("root"))
    linked = pairs.join(least, "node")
    if larger_only:
        out = linked.where(F.col("other") > F.col("node")).select(F.col("other").alias("u"), F.col("root").alias("v"))
    else:
        # pairs run from a node to smaller ones; the node itself moves to the root too
        out = linked.select(F.explode(F.array("node", "other")).alias("u"), F.col("root").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); the component is its smallest node."""
    edges = written(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct(), "links")
    before, parts = None, max(8, edges.count() // ROWS)  # few links need few tasks and files
    while True:
        larger = _star(_both_ways(edges), True).select(F.col("u").alias("node"), F.col("v").alias("other"))
        edges = written(_star(larger, False).coalesce(parts), "stars")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
