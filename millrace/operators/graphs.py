"""Graph algorithms over linked keys, with an iteration count logarithmic in the path length.

Each iteration is written to the shared checkpoint directory, so losing an executor recomputes at
most one iteration. Only the final checkpoint is retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from millrace.folders import discarding_intermediates, materialize
from millrace.operators.joins import lookup_join
from millrace.operators.latest import greatest_per_key


@discarding_intermediates()
def resolve_renames(renames: DataFrame) -> DataFrame:
    """Resolve each ``old_key`` to its final ``new_key``, along with ``hops`` and ``last_seq``.

    A key's outgoing edge is its rename with the highest ``seq``, with ties broken by the lowest
    ``file_no``. Chains only follow edges with increasing ``seq``, which prevents cycles. Each
    iteration joins every unresolved chain to the chain starting at its endpoint, doubling the
    distance covered (pointer jumping).
    """
    edges = greatest_per_key(
        renames, ["old_key"], struct("seq", bitwise_not("file_no"))
    )
    chains = edges.selectExpr(
        "old_key",
        "seq AS first_seq",
        "new_key",
        "1 AS hops",
        "seq AS last_seq",
        "true AS is_open",
    )
    while True:
        progress = Observation()
        chains = materialize(
            chains.observe(progress, count_if("is_open").alias("open"))
        )
        if not progress.get["open"]:
            return chains.select("old_key", "new_key", "hops", "last_seq")
        successors = chains.select(
            col("old_key").alias("new_key"), struct("*").alias("onward")
        )
        is_later = expr("onward.first_seq > last_seq")
        extended = lookup_join(
            chains.filter("is_open"), successors, ["new_key"], "left", is_later
        )
        chains = chains.filter("NOT is_open").union(
            extended.selectExpr(
                "old_key",
                "first_seq",
                "coalesce(onward.new_key, new_key)",
                "hops + coalesce(onward.hops, 0)",
                "coalesce(onward.last_seq, last_seq)",
                "onward.is_open IS TRUE",
            )
        )


def linked_groups(rows: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that share a ``link_col`` value, directly or transitively.

    Returns each member with its ``group_id`` (the group's smallest member) and ``group_size``.
    Members sharing a value connect only to the smallest one, keeping the edge count linear.
    """
    bounds = rows.groupBy(link_col).agg(
        F.min(member_col).alias("low"), F.max(member_col).alias("top")
    )
    edges = lookup_join(
        rows.select(link_col, member_col), bounds.filter("low < top"), [link_col]
    )
    edges = (
        edges.select(col(member_col).alias("high"), "low")
        .filter("low < high")
        .distinct()
    )
    roots = connected_components(edges).select(col("high").alias(member_col), "low")

    sizes = roots.groupBy(col("low").alias("group_id")).agg(count("*").alias("others"))
    members = rows.select(member_col).distinct().join(roots, member_col, "left")
    members = members.select(member_col, coalesce("low", member_col).alias("group_id"))
    size = (coalesce("others", lit(0)) + 1).alias("group_size")
    return lookup_join(members, sizes, ["group_id"], "left").select(
        member_col, "group_id", size
    )


@discarding_intermediates()
def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` edges to one per non-root node, pointing to its component's minimum.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and no task collects a node's adjacency list.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
