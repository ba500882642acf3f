"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from lapsewatch.storage import Materializer


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable node) for every non-root node.

    Each edge points from a ``high`` node to a smaller ``low`` node. In each iteration, every node picks
    its smallest neighbour as its parent. The edge to the parent is shortcut to the grandparent, and all
    other edges move to the parents of their endpoints. Path lengths halve, so the iteration count is
    logarithmic in the longest path, and the edge count never grows (Liu and Tarjan, 2019). Every
    iteration is materialized.
    """
    while True:
        # Materializing gives the parents a separate shuffle, so AQE can split a high-degree node's skewed edges.
        parents = store(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), F.max("low").alias("furthest")
            )
        )
        if _is_star_forest(parents):
            return parents.select(
                col("high").alias("id"), col("parent").alias("component")
            )
        edges = store(_contract_edges(edges, parents.drop("furthest")))


def _is_star_forest(parents: DataFrame) -> bool:
    """Return whether every non-root node has exactly one smaller neighbour, and that neighbour is a root."""
    with_grandparent = parents.join(
        parents.select(col("high").alias("parent")), "parent", "left_semi"
    )
    return (
        parents.filter(col("parent") != col("furthest")).isEmpty()
        and with_grandparent.isEmpty()
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges.join(parents, "high").join(
        parents.toDF("low", "grandparent"), "low", "left"
    )
    src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
    dst = coalesce("grandparent", "low")
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return joined.filter(src != dst).select(*endpoints).distinct()
