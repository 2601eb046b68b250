"""Connected components of a large graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest of them; of the neighbours, either
    only the smaller ones with the node itself, or only the larger ones."""
    both = edges if smaller_only else edges.unionByName(edges.selectExpr("b as a", "a as b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    tied = both.join(lowest, "a").where("b <> _least" if smaller_only else "b > a").selectExpr("b as a", "_least as b")
    if smaller_only:
        tied = tied.unionByName(lowest.selectExpr("a", "_least as b"))
    return tied.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node with an edge: node, component (its smallest reachable node).

    ``edges`` has two columns of node ids; edges with a null and loops are ignored. Each round
    ties nodes to smaller ones until all edges of a component lead to its smallest node, which
    takes about as many rounds as the logarithm of the longest path.
    """
    a, b = edges.columns
    current = materialize(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component_edges")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return current.selectExpr("a as node", "b as component").unionByName(
                current.selectExpr("b as node", "b as component").distinct())
        before = state
        current = materialize(_to_smallest(_to_smallest(current, False), True), "component_edges")
