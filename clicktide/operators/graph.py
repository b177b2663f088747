"""Iterative graph algorithms on an edge list with ``source`` and ``target`` columns.

Both run until convergence rather than for a fixed number of passes. Each pass is checkpointed to
shared storage, so losing an executor costs at most one pass. A checkpoint is deleted once the next
one is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from clicktide.operators.skew import (
    Lookup,
    join_dimension,
    estimate_num_tasks,
    with_group_value,
)
from clicktide.workspace import counted, materialize, release

_STEPS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank score of each ``node``, with a relative error within ``tolerance``.

    With probability ``damping`` the random walk follows an edge, chosen by ``weight``. Otherwise,
    and always at a dangling node, it teleports to a random node. ``edges`` is read several times.
    """
    # Numeric IDs join and aggregate much faster than names. Materialize them to keep them stable.
    nodes = materialize(
        edges.selectExpr("stack(2, source, weight, target, null) as (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("leaving"))
        .withColumn("number", monotonically_increasing_id())
    )
    sources = nodes.toDF("source", "leaving", "source_number")
    targets = nodes.drop("leaving").toDF("target", "target_number")
    target_lookup = Lookup.measure(edges, targets, ["target"])
    transitions = target_lookup.join(
        join_dimension(edges, sources, ["source"]), targets
    ).select("source_number", "target_number", damping * col("weight") / col("leaving"))
    # Self-loops with a null share preserve each node and its previous rank across iterations.
    self_loops = nodes.selectExpr(
        "number as source", "number as target", "double(null) as share"
    )
    scores = _iterate_until_converged(
        materialize(self_loops.union(transitions)), 1 - damping, tolerance
    )
    return nodes.join(scores, "number").select("node", "score")


def _iterate_until_converged(
    edges: DataFrame, reset_prob: float, tolerance: float
) -> DataFrame:
    """Iteratively solve ``rank = reset_prob + sum(share * rank)`` and normalize to a sum of 1.

    The scores are the same for any constant ``reset_prob``, so several steps can run as one job
    without a global sum between them. If a step changes no rank by more than ``e * reset_prob``,
    every rank is within a factor ``1 +/- e`` of the solution.
    """
    ranks = edges.filter(col("share").isNull()).select("source", lit(1.0).alias("rank"))
    # Shuffle the ranks even if small: a broadcast would collect them on the driver at every step.
    source_lookup = Lookup.shuffled(edges, ["source"])
    edges = source_lookup.arrange(edges, estimate_num_tasks(edges, edges.count()))
    with counted(edges):
        while True:
            prev_ranks = ranks
            for _ in range(_STEPS_PER_PASS):
                ranks = _page_rank_step(
                    source_lookup.join(edges, ranks.select("source", "rank"), "inner"),
                    reset_prob,
                )
            ranks = materialize(ranks)
            release(prev_ranks)
            num_nodes, rank_sum, prev_rank_sum, max_delta = ranks.selectExpr(
                "count(*)", "sum(rank)", "sum(previous)", "max(abs(rank - previous))"
            ).first()
            # Normalization can double the error.
            if not num_nodes or max_delta <= reset_prob * tolerance / (2 + tolerance):
                return ranks.select("source", col("rank") / rank_sum).toDF(
                    "number", "score"
                )
            # Speed up convergence by rescaling so that teleports offset the rank lost per step.
            scale = reset_prob / (reset_prob + (prev_rank_sum - rank_sum) / num_nodes)
            ranks = ranks.withColumn("rank", col("rank") * scale)


def _page_rank_step(ranked_edges: DataFrame, reset_prob: float) -> DataFrame:
    share, rank = col("share"), col("rank")
    return ranked_edges.groupBy(col("target").alias("source")).agg(
        F.sum(coalesce(share * rank, lit(reset_prob))).alias("rank"),
        F.max(when(share.isNull(), rank)).alias("previous"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in about log(n) passes even on a long chain.
    """
    current_edges = materialize(
        edges.filter(col("source") != col("target"))
        .selectExpr(
            "greatest(source, target) as node", "least(source, target) as neighbour"
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        prev_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release(prev_edges)
    return current_edges.selectExpr(
        "stack(2, node, neighbour, neighbour, neighbour) as (node, component)"
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_value(
        edges, "node", "least", F.min, col("neighbour"), "neighbour"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
    )
    larger_neighbours = _with_min_neighbour(symmetric).filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour as node", "least(node, least) as neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "if(neighbour = least, node, neighbour) as node", "least as neighbour"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has either one edge, to a smaller node, or only larger neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) as (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 and bool_or(points_down) as unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
