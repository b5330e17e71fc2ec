"""Pointer jumping and connected components, with iteration counts that scale logarithmically with graph size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.operators.joins import lookup_join, size_in_bytes
from postveil.session import cut_lineage_and_observe


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve (source, target) pointers, one per source, to their terminal nodes.

    Returns (source, end, hops); ``end`` and ``hops`` are null if the path leads into a cycle. Each
    iteration doubles the distance covered. Paths of every length up to the longest exist, so if an
    iteration resolves no rows, the remaining rows can never be resolved.
    """
    aggs = {"n_open": F.count_if(~F.col("done")), "bytes": size_in_bytes()}
    first_hop = {"hops": F.lit(1).cast("bigint"), "done": F.lit(False)}
    pending, metrics = cut_lineage_and_observe(
        pointers.select("source", "target").withColumns(first_hop), **aggs
    )
    resolved = pending.limit(0)
    prev_n_pending = None
    max_bytes = 0
    while metrics["n_open"] not in (0, prev_n_pending):
        # Every row came from an earlier iteration, so the sum of their sizes is an upper bound on the total.
        prev_n_pending = metrics["n_open"]
        max_bytes = max_bytes + metrics["bytes"]
        successors = resolved.unionByName(pending).select(
            F.col("source").alias("target"),
            F.struct("target", "hops", "done").alias("next"),
        )
        advanced = lookup_join(pending, successors, "target", "left", max_bytes).select(
            "source",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.done", F.lit(True)).alias("done"),
        )
        state, metrics = cut_lineage_and_observe(advanced, **aggs)
        resolved = resolved.unionByName(state.filter("done"))
        pending = state.filter("NOT done")
    return resolved.unionByName(pending).select(
        "source",
        F.when(F.col("done"), F.col("target")).alias("end"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for two-column ``edges``, labelling each component by its minimum node.

    The minimum node itself gets no row. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star around that node.
    """
    graph, metrics = cut_lineage_and_observe(
        _deduplicate_edges(edges), bytes=size_in_bytes()
    )
    while not _is_star_forest(graph):
        # Neither step adds edges, so the input size is an upper bound for both lookup tables.
        contracted = _small_star(_large_star(graph, metrics["bytes"]), metrics["bytes"])
        graph, metrics = cut_lineage_and_observe(contracted, bytes=size_in_bytes())
    return graph.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, max_bytes: int
) -> DataFrame:
    """Add ``least``: the minimum lower neighbour of each edge's ``endpoint_col`` node, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, endpoint_col, "left", max_bytes)


def _large_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", max_bytes)
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, "high", max_bytes)
    return _deduplicate_edges(joined.select(F.explode(F.array("high", "low")), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
