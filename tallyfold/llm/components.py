"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints ``a`` and ``b`` of ``edges``.

    A component is identified by its minimum node. That node and isolated nodes have no output row.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which reduces each component to a star in a number of iterations that grows with
    the logarithm of its size. Adjacency lists are never collected: only the minimum neighbour is
    computed, with partial aggregation, and joined back. Converged stars are removed immediately.
    """
    graph = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    stars = []
    while True:
        relinked = measure(_large_star(stage(graph.distinct())), "NOT done", stage)
        stars.append(
            relinked.rows.filter("done").selectExpr("high AS node", "low AS component")
        )
        if not relinked.matching:
            return reduce(DataFrame.unionByName, stars)
        graph = _small_star(relinked.rows.filter("NOT done"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its minimum neighbour, and flag converged stars."""
    endpoints = graph.selectExpr("stack(2, high, low, low, NULL) AS (node, parent)")
    internal_nodes = measure(
        endpoints.groupBy("node")
        .agg(F.min("parent").alias("parent"), F.count("*").alias("degree"))
        .filter("parent IS NOT NULL AND degree > 1"),
        store=stage,
    )
    # Internal nodes are neither star centres nor leaves, so adjacent stars have not converged.
    internal_keys = internal_nodes.narrowed(
        internal_nodes.rows.selectExpr("node AS high")
    )
    unconverged = (
        internal_keys.join_to(graph, ["high"], "left_semi", spread_by=["low"])
        .select("low")
        .unionByName(
            internal_nodes.rows.selectExpr("node AS low", "parent"),
            allowMissingColumns=True,
        )
        .groupBy("low")
        .agg(F.coalesce(F.min("parent"), "low").alias("parent"))
    )
    joined = measure(unconverged, store=stage).join_to(
        graph, ["low"], "left", spread_by=["high"]
    )
    return joined.selectExpr(
        "high", "nvl(parent, low) AS low", "parent IS NULL AS done"
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    parents = measure(
        graph.groupBy("high").agg(F.min("low").alias("parent")), store=stage
    )
    joined = parents.join_to(graph, ["high"], "inner", spread_by=["low"])
    return joined.selectExpr("IF(low = parent, high, low) AS high", "parent AS low")
