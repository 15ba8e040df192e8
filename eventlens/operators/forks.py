"""Roots of fork networks by pointer jumping over DataFrames.

Fork events give parent -> child edges (the forked repository and the new fork). Each child keeps
its smallest parent, so every repository has at most one parent and following parents either
reaches a root (a repository with no parent) or enters a cycle.

Pointer jumping doubles the distance each node's pointer covers on every round: a node's pointer
moves to its pointer's pointer and the distances add. A node is resolved once its pointer is a
root; resolved nodes leave the working set, so a hot root with millions of forks stops being
joined against as soon as they point at it. When a round resolves no new node, the remaining
ones lead into cycles (a node at depth d > 2^k has an ancestor at exactly 2^k that would
resolve). For those, a second doubling tracks the minimum id along each pointer's path: after
enough rounds the pointer lies on the cycle and its path covers the whole cycle, giving the
cycle's smallest id. Each round is a join over the working set, checkpointed to cut lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.payload import integer_field, parsed, with_parsed_payload


def fork_edges(staged: DataFrame) -> DataFrame:
    """Distinct (parent, child) pairs of staged fork events with a readable integer child."""
    forks = with_parsed_payload(
        staged.where((F.col("event_type") == "ForkEvent") & F.col("repo_id").isNotNull())
    )
    child = integer_field(parsed(), "$.forkee.id")
    return (
        forks.select(F.col("repo_id").alias("parent"), child.alias("child"))
        .where(F.col("child").isNotNull())
        .distinct()
    )


def fork_roots(edges: DataFrame) -> DataFrame:
    """Per repository in any edge: its root and depth (null depth for nodes reaching a cycle,
    whose root is the smallest id on that cycle)."""
    parents = edges.groupBy("child").agg(F.min("parent").alias("parent"))
    # Repositories that are no fork are their own roots; only forks look their parent up.
    roots = (
        edges.select(F.col("parent").alias("node"))
        .distinct()
        .join(parents.select(F.col("child").alias("node")), "node", "left_anti")
        .select(
            "node",
            F.col("node").alias("ptr"),
            F.lit(0).cast("long").alias("dist"),
            F.lit(True).alias("resolved"),
        )
    )
    # A fork is resolved when its pointer is a root; a pointer is a root when it has no parent.
    grand = parents.select(F.col("child").alias("parent"), F.lit(False).alias("parent_is_root"))
    forks = parents.join(grand, "parent", "left").select(
        F.col("child").alias("node"),
        F.col("parent").alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
        F.coalesce("parent_is_root", F.lit(True)).alias("resolved"),
    )
    resolved = roots.unionByName(forks).checkpoint()
    total = resolved.count()
    pending_count = resolved.where(~F.col("resolved")).count()
    for _ in range(max(1, math.ceil(math.log2(max(total, 2)))) + 2):
        if pending_count == 0:
            break
        lookup = resolved.select(
            F.col("node").alias("via"),
            F.col("ptr").alias("via_ptr"),
            F.col("dist").alias("via_dist"),
            F.col("resolved").alias("via_resolved"),
        )
        pending = resolved.where(~F.col("resolved"))
        # Every pending pointer has a parent, so it is a node of ``lookup``.
        jumped = pending.join(lookup, pending.ptr == lookup.via).select(
            "node",
            F.col("via_ptr").alias("ptr"),
            (F.col("dist") + F.col("via_dist")).alias("dist"),
            F.col("via_resolved").alias("resolved"),
        )
        resolved = resolved.where("resolved").unionByName(jumped).checkpoint()
        still = resolved.where(~F.col("resolved")).count()
        if still == pending_count:
            break
        pending_count = still
    finished = resolved.where("resolved").select(
        F.col("node").alias("repo_id"), F.col("ptr").alias("root_id"), F.col("dist").alias("depth")
    )
    cyclic = resolved.where(~F.col("resolved")).select("node")
    return finished.unionByName(_cycle_roots(cyclic, parents))


def _cycle_roots(cyclic: DataFrame, parents: DataFrame) -> DataFrame:
    """Smallest id on the cycle each node leads into; depth null."""
    size = cyclic.count()
    if size == 0:
        return cyclic.sparkSession.createDataFrame([], "repo_id bigint, root_id bigint, depth bigint")
    # Every node here has a parent, which is also here.
    state = (
        cyclic.join(parents, cyclic.node == parents.child)
        .select("node", F.col("parent").alias("ptr"), F.col("parent").alias("low"))
        .checkpoint()
    )
    for _ in range(math.ceil(math.log2(max(size, 2))) + 1):
        lookup = state.select(
            F.col("node").alias("via"), F.col("ptr").alias("via_ptr"), F.col("low").alias("via_low")
        )
        state = (
            state.join(lookup, state.ptr == lookup.via)
            .select(
                "node",
                F.col("via_ptr").alias("ptr"),
                F.least("low", "via_low").alias("low"),
            )
            .checkpoint()
        )
    lows = state.select(F.col("node").alias("via"), F.col("low").alias("cycle_low"))
    return state.join(lows, state.ptr == lows.via).select(
        F.col("node").alias("repo_id"),
        F.col("cycle_low").alias("root_id"),
        F.lit(None).cast("long").alias("depth"),
    )
