"""Top-N recommendations of items that a user has not seen yet.

An item's score for a user is the maximum of two signals:

* Category affinity (``taste``): the number of the user's items in its category, smoothed towards
  the global distribution, times the item's share of that category's audience.
* Item relatedness (``kinship``): how often users navigate between it and the user's seen items.

The top N is exact without scoring every item. Within a category, affinity is proportional to
popularity, and in categories the user never visited it is proportional to overall popularity. The
only candidates are therefore the top unseen items of those lists and the user's related items.

Spark sizes tasks by their input, but candidate generation has a large fan-out. Candidates are
therefore counted up front, and that count sets the number of tasks that generate and score them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    size,
    struct,
    when,
)

from clicktide.functions.measures import all_not_null, zero_if_null
from clicktide.operators.browsing import item_transitions, item_neighbours
from clicktide.operators.frames import union_all
from clicktide.operators.ranking import top_n_per_group
from clicktide.operators.skew import (
    Lookup,
    group_pairs,
    join_dimension,
    estimate_num_tasks,
    explode_sequence,
    with_group_value,
    with_running_sums,
)
from clicktide.session import run_concurrently
from clicktide.workspace import materialize

# Number of pseudo-items used to smooth a user's category affinity towards the global distribution.
_AFFINITY_SMOOTHING = 10.0
# A related item needs this share of an item's transitions; the total is smoothed to reduce noise.
_MIN_RELATED_SHARE = 0.02
_TRANSITION_SMOOTHING = 5.0

# Key of the global popularity list. Each item is ranked in this list and in its category's list.
_OVERALL = "overall"


def recommend_items(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` items in ``events``, excluding items they interacted with."""
    valid_events = events.filter(all_not_null("user_id", "item_id"))
    seen = materialize(valid_events.select("user_id", "item_id").distinct())
    (affinity_candidates, affinity_count), (related_candidates, related_count) = (
        run_concurrently(
            events.sparkSession,
            [
                lambda: _category_affinity_candidates(valid_events, seen, n),
                lambda: _related_item_candidates(valid_events, seen),
            ],
        )
    )
    candidates = union_all(
        [affinity_candidates, related_candidates, seen.withColumn("seen", lit(True))]
    )
    num_tasks = estimate_num_tasks(
        candidates, affinity_count + related_count + seen.count()
    )
    scored = group_pairs(candidates, "user_id", "item_id", seen, num_tasks).agg(
        greatest(F.max("taste"), F.sum("kinship")).alias("score"),
        count("seen").alias("seen"),
    )
    top_items = top_n_per_group(
        scored.filter("seen = 0"), ["user_id"], "item_id", "score", n
    )
    return top_items.select("user_id", "rank", "item_id", "score")


def _collect_sum(df: DataFrame, column: Column) -> int:
    return df.agg(zero_if_null(F.sum(column))).first()[0]


def _related_item_candidates(
    events: DataFrame, seen: DataFrame
) -> tuple[DataFrame, int]:
    """Return the related items of each seen item, and the total candidate count.

    An item has fewer than 50 related items, since their shares sum to less than 1.
    """
    share = col("moves") / (col("all_moves") + _TRANSITION_SMOOTHING)
    related_item = struct(col("neighbour").alias("item_id"), share.alias("kinship"))
    neighbours = item_neighbours(materialize(item_transitions(events))).filter(
        share >= _MIN_RELATED_SHARE
    )
    related = materialize(
        neighbours.groupBy("item_id").agg(collect_list(related_item).alias("kindred"))
    )
    user_counts = related.join(seen.groupBy("item_id").count().hint("merge"), "item_id")
    num_candidates = _collect_sum(user_counts, col("count") * size("kindred"))
    item_lookup = Lookup.measure(seen, related, ["item_id"])
    num_tasks = estimate_num_tasks(seen, num_candidates)
    if item_lookup.broadcast:
        repartitioned = seen.repartition(num_tasks, "user_id", "item_id")
    else:
        repartitioned = item_lookup.arrange(seen, num_tasks)
    return (
        item_lookup.join(repartitioned, related, "inner").selectExpr(
            "user_id", "inline(kindred)"
        ),
        num_candidates,
    )


def _category_affinity_candidates(
    events: DataFrame, seen: DataFrame, n: int
) -> tuple[DataFrame, int]:
    """Return the top items of each user's popularity lists, and an upper bound on their count.

    Each list is read deep enough to include ``n`` unseen items.
    """
    items = materialize(_build_item_lists(events, seen))
    ranked_items = materialize(_rank_items_by_audience(items))
    seen_counts = materialize(
        join_dimension(seen, items, ["item_id"], "inner")
        .select("user_id", explode("lists").alias("list"))
        .groupBy("user_id", "list")
        .agg(count("*").alias("items_seen"))
    )
    max_rank = col("items_seen") + n
    ranks = explode_sequence(seen_counts, "place", max_rank)
    max_candidates = _collect_sum(seen_counts, max_rank)
    rank_lookup = Lookup.measure(ranks, ranked_items, ["list", "place"])
    candidates = rank_lookup.join(
        rank_lookup.arrange(ranks, estimate_num_tasks(ranks, max_candidates)),
        ranked_items,
        "inner",
    )
    user_weight = when(
        col("list") != _OVERALL, col("items_seen") / col("list_audience")
    )
    prior_weight = _AFFINITY_SMOOTHING / items.agg(F.sum("audience")).scalar()
    affinity = (col("audience") * (zero_if_null(user_weight) + prior_weight)).alias(
        "taste"
    )
    return candidates.select("user_id", "item_id", affinity), max_candidates


def _build_item_lists(events: DataFrame, seen: DataFrame) -> DataFrame:
    """Return each item's user count (``audience``) and ``lists``: overall and modal category."""
    modal_category = F.min(struct(col("category").isNull(), -col("count"), "category"))[
        "category"
    ]
    return (
        events.groupBy("item_id", "category")
        .count()
        .groupBy("item_id")
        .agg(
            array(lit(_OVERALL), concat_ws(":", lit("category"), modal_category)).alias(
                "lists"
            )
        )
        .join(seen.groupBy("item_id").agg(count("*").alias("audience")), "item_id")
    )


def _rank_items_by_audience(items: DataFrame) -> DataFrame:
    """Rank items by audience within each list as ``place``, and add the list's total audience."""
    audience = col("audience")
    list_entries = items.select("item_id", audience, explode("lists").alias("list"))
    order_by = [audience.desc(), col("item_id")]
    ranked = with_running_sums(list_entries, ["list"], order_by, {"place": lit(1)})
    return with_group_value(ranked, "list", "list_audience", F.sum, audience, "item_id")
