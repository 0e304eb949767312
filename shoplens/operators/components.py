"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.workspace import saved


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours (only the larger ones, or only the smaller ones and itself) at their least node."""
    both = edges.union(edges.select("v", "u")) if larger_only else edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    near = both.join(least, "u")
    if larger_only:
        near = near.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        near = near.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    return near.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the least node of their component.

    edges: two columns of node ids, in any order and repeated at will. Returns
    (node, component) for every node with a neighbour. Each step turns the graph
    into flatter stars with the same components until every node points at its
    least one; only two numbers a step reach the driver.
    """
    one, other = edges.columns
    stars = saved(
        edges.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v")).where("u != v").distinct(), "components"
    )
    before = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        before = mark
        stars = saved(_to_least(_to_least(stars, True), False), "components")
