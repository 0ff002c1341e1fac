"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Adjacency lists are never collected: each step is a min aggregation, which Spark partially
aggregates before the shuffle, and a join, which it splits on skewed high-degree nodes. Every
iteration is materialized to shared scratch storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from storytide.operators.joins import lookup
from storytide.sources.scratch import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest reachable node.

    Root nodes are not included in the output.
    """
    node_columns = node_pairs.columns
    edges = node_pairs.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("leaf"), count("*").alias("n")
    )
    return degrees.filter("leaf AND n > 1").isEmpty()
