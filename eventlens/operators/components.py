"""Connected components of an undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the smallest of a and its neighbours as ``low``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    low = low.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return edges.join(low, edges.a == low.node).select("a", "b", "low")


def component_roots(edges: DataFrame) -> DataFrame:
    """Each node with a smaller node in its component, as (node, root): the component's smallest.

    ``edges`` has two long columns ``a`` and ``b``. Nodes that are their component's smallest, or
    have no edge to another node, have no row. Every round hangs the larger neighbours of a node
    and then the smaller ones on the smallest of them, which takes a number of rounds that grows
    with the logarithm of the graph's size; a node of very many edges is only counted and joined.
    The session needs a checkpoint folder.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(20,0)"))
        ).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        outer = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outer = outer.distinct().checkpoint()
        inner = _to_smallest(outer)
        inner = inner.select("a", F.col("low").alias("b")).union(
            inner.where("b <> low").select("b", "low")
        )
        edges = inner.distinct().checkpoint()
