"""Item-to-item transition graph built from users' consecutive views."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from clicktide.functions.measures import all_not_null, is_stage
from clicktide.functions.time import MINUTE, shift_timestamp
from clicktide.operators.graph import connected_components, page_rank
from clicktide.operators.skew import (
    join_dimension,
    with_preceding_max,
    with_group_value,
)
from clicktide.schema import VIEW
from clicktide.workspace import materialize

MAX_TRANSITION_GAP = 30 * MINUTE


def item_transitions(
    events: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Count the transitions from each ``source`` item to each ``target`` item, as ``moves``.

    A transition is two consecutive views of different items by one user, at most ``max_gap`` apart.
    """
    order_by = ["event_time", "item_id"]
    views = events.filter(is_stage(VIEW) & all_not_null("user_id", *order_by)).select(
        "user_id", *order_by
    )
    view = struct(*order_by)
    return (
        with_preceding_max(
            views.distinct(), "user_id", order_by, "previous", view, max_gap
        )
        .selectExpr(
            *order_by, "previous.item_id as source", "previous.event_time as left"
        )
        .filter(col("source") != col("item_id"))
        .filter(shift_timestamp("left", max_gap) >= col("event_time"))
        .groupBy("source", col("item_id").alias("target"))
        .agg(F.count("*").alias("moves"))
    )


def _transition_totals(transitions: DataFrame) -> DataFrame:
    endpoints = transitions.selectExpr(
        "stack(2, target, moves, 0L, source, 0L, moves) as (item_id, came, went)"
    )
    return endpoints.groupBy("item_id").agg(
        F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out")
    )


def item_page_rank(events: DataFrame) -> DataFrame:
    """Return each item's inbound and outbound transition counts and weighted PageRank ``score``."""
    transitions = materialize(item_transitions(events))
    scores = page_rank(transitions.withColumnRenamed("moves", "weight"))
    return _transition_totals(transitions).join(
        scores.withColumnRenamed("node", "item_id"), "item_id"
    )


def item_neighbours(transitions: DataFrame) -> DataFrame:
    """Count undirected transitions per item and ``neighbour``, and per item as ``all_moves``."""
    bidirectional = transitions.selectExpr(
        "moves", "stack(2, source, target, target, source) as (item_id, neighbour)"
    )
    pairs = bidirectional.groupBy("item_id", "neighbour").agg(
        F.sum("moves").alias("moves")
    )
    return with_group_value(
        pairs, "item_id", "all_moves", F.sum, col("moves"), "neighbour"
    )


def cluster_items(
    events: DataFrame, min_transitions: int = 2, min_percent: int = 5
) -> DataFrame:
    """Cluster items into connected components of the transition graph.

    Two items are linked if they share at least ``min_transitions`` transitions, making up at least
    ``min_percent`` of each item's total. ``family_id`` is the smallest item ID in the cluster.
    """
    transitions = materialize(item_transitions(events))
    count = col("moves")
    edges = (
        item_neighbours(transitions)
        .filter(
            (count >= min_transitions) & (100 * count >= min_percent * col("all_moves"))
        )
        .groupBy(
            least("item_id", "neighbour").alias("source"),
            greatest("item_id", "neighbour").alias("target"),
        )
        .count()
        .filter(col("count") == 2)
    )
    components = connected_components(edges).toDF("item_id", "family_id")
    sizes = components.groupBy("family_id").agg(F.count("*").alias("family_size"))
    clusters = join_dimension(components, sizes, ["family_id"])
    return (
        _transition_totals(transitions)
        .join(clusters, "item_id", "left")
        .select(
            "item_id",
            coalesce("family_id", "item_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )
