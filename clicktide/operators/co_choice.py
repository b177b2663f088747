"""Exact co-occurrence counts of carted or purchased items, without pairing up large baskets.

A user's *basket* is every item they carted or purchased. Only baskets of at most ``small_basket``
items are exploded into pairs, which is linear in the input. Large baskets, such as those of bots,
use a different exact algorithm:

* Items in exactly the same set of large baskets form a *group*. Large baskets add the same count to
  every pair of items from two given groups, so they are counted per pair of groups.
* A partner that co-occurs with an item only in large baskets ties with the rest of its group, so
  only the first few members of a group can be among the item's top partners.
* Two groups that share two baskets share one that is the largest of neither (prefix filtering). A
  group's largest basket is therefore excluded from pair generation and looked up afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clicktide.functions.measures import all_not_null, zero_if_null
from clicktide.operators.ranking import top_n_per_group
from clicktide.operators.skew import Lookup, join_dimension, with_group_value
from clicktide.schema import ADD_TO_CART, PURCHASE
from clicktide.workspace import materialize

MAX_SMALL_BASKET_SIZE = 128
MIN_SHARED_USERS = 2


def top_co_occurring_items(
    events: DataFrame, n: int = 5, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each item's top ``n`` partners by shared users (minimum 2), with each pair's lift."""
    is_cart_or_purchase = col("interaction_type").isin(ADD_TO_CART, PURCHASE)
    is_basket_event = is_cart_or_purchase & all_not_null("user_id", "item_id")
    user_items = events.filter(is_basket_event).select("user_id", "item_id").distinct()
    user_items = materialize(
        with_group_value(user_items, "user_id", "size", F.sum, lit(1), "item_id")
    )

    pairs = _count_small_basket_pairs(
        user_items.filter(col("size").between(2, small_basket))
    )
    large_baskets = user_items.filter(col("size") > small_basket)
    if not large_baskets.isEmpty():
        pairs = _add_large_baskets(pairs, large_baskets, n)
    frequent_pairs = pairs.filter(col("shared_users") >= MIN_SHARED_USERS)
    top_pairs = materialize(
        top_n_per_group(frequent_pairs, ["item_id"], "other_item_id", "shared_users", n)
    )

    user_counts = user_items.groupBy("item_id").agg(
        count("*").cast("double").alias("users")
    )
    top_pairs = join_dimension(
        top_pairs, user_counts.toDF("other_item_id", "other_users"), ["other_item_id"]
    )
    total_users = user_items.agg(count_distinct("user_id").cast("double")).scalar()
    lift = col("shared_users") * total_users / (col("users") * col("other_users"))
    return top_pairs.join(user_counts, "item_id").select(
        "item_id", "rank", "other_item_id", "shared_users", lift.alias("lift")
    )


def _count_small_basket_pairs(user_items: DataFrame) -> DataFrame:
    """Count shared users once per unordered item pair, then emit the pair in both directions."""
    baskets = user_items.groupBy("user_id").agg(
        sort_array(collect_list("item_id")).alias("items")
    )
    return (
        baskets.selectExpr("items", "posexplode(items) as (position, a)")
        .selectExpr("a", "explode(slice(items, position + 2, size(items))) as b")
        .groupBy("a", "b")
        .agg(count("*").alias("shared_users"))
        .selectExpr("stack(2, a, b, b, a) as (item_id, other_item_id)", "shared_users")
    )


def _add_large_baskets(pairs: DataFrame, large_baskets: DataFrame, n: int) -> DataFrame:
    """Add large-basket counts to ``pairs``, plus top-N candidates found only in large baskets."""
    item_groups = materialize(_group_items(large_baskets))
    baskets = materialize(
        join_dimension(large_baskets, item_groups, ["item_id"])
        .select("group", "largest", "user_id")
        .distinct()
    )
    overlaps = materialize(_count_overlaps_excluding_largest(baskets))

    other_item_groups = item_groups.toDF(
        *(f"other_{name}" for name in item_groups.columns)
    )
    join_keys = ["group", "other_group"]
    existing_pairs = join_dimension(materialize(pairs), item_groups, ["item_id"])
    existing_pairs = join_dimension(
        existing_pairs, other_item_groups, ["other_item_id"]
    )
    existing_pairs = join_dimension(
        existing_pairs, overlaps.select(*join_keys, "common"), join_keys
    )
    existing_pairs = _add_largest_basket_overlap(existing_pairs, baskets).withColumn(
        "shared_users", col("shared_users") + col("common")
    )

    # Take n + 1, because an item can appear among the top partners of its own group.
    top_members = top_n_per_group(
        other_item_groups, ["other_group"], "other_item_id", "other_largest", n + 1
    ).select("other_group", "other_item_id")
    frequent_overlaps = _add_largest_basket_overlap(overlaps, baskets).filter(
        col("common") >= MIN_SHARED_USERS
    )
    candidates = Lookup.shuffled(overlaps, ["other_group"]).join(
        frequent_overlaps, top_members, "inner"
    )
    top_candidates = (
        top_n_per_group(candidates, ["group"], "other_item_id", "common", n + 1)
        .groupBy("group")
        .agg(collect_list(struct("other_item_id", "common")).alias("shortlist"))
    )
    large_basket_pairs = (
        join_dimension(item_groups, materialize(top_candidates), ["group"], "inner")
        .selectExpr("item_id", "inline(shortlist) as (other_item_id, shared_users)")
        .filter("item_id != other_item_id")
    )
    return (
        existing_pairs.select(*large_basket_pairs.columns)
        .union(large_basket_pairs)
        .groupBy("item_id", "other_item_id")
        .agg(F.max("shared_users").alias("shared_users"))
    )


def _group_items(large_baskets: DataFrame) -> DataFrame:
    """Return each item's ``group`` (a 128-bit hash of its large baskets) and ``largest`` basket."""

    def hash_baskets(seed: int) -> Column:
        return bit_xor(xxhash64(lit(seed), "user_id"))

    return large_baskets.groupBy("item_id").agg(
        concat_ws(":", hash_baskets(0), hash_baskets(1)).alias("group"),
        F.max(struct("size", "user_id")).alias("largest"),
    )


def _count_overlaps_excluding_largest(baskets: DataFrame) -> DataFrame:
    """Count shared baskets per group pair as ``common``, excluding either group's largest basket.

    A basket's groups are hashed into tiles of bounded size, and the self-join runs per tile pair.
    """
    non_largest = baskets.filter("user_id != largest.user_id")
    with_counts = with_group_value(
        non_largest, "user_id", "groups", F.sum, lit(1), "group"
    )
    num_tiles = ceil(col("groups") / MAX_SMALL_BASKET_SIZE)
    tiled = with_counts.select(
        "user_id",
        "group",
        "largest",
        pmod(xxhash64("group"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other_tile"),
    )
    other_tiled = tiled.toDF(
        "user_id", "other_group", "other_largest", "other_tile", "tile"
    )
    return (
        tiled.join(other_tiled, ["user_id", "tile", "other_tile"])
        .groupBy("group", "largest", "other_group", "other_largest")
        .agg(count("*").alias("common"))
    )


def _add_largest_basket_overlap(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add the groups' largest baskets to ``common``. Only the smaller of the two can be shared."""
    first_is_smaller = col("largest") <= col("other_largest")
    probes = pairs.withColumns(
        {
            "probe_user": least("largest", "other_largest")["user_id"],
            "probe_group": when(first_is_smaller, col("other_group")).when(
                ~first_is_smaller, col("group")
            ),
        }
    )
    memberships = baskets.selectExpr(
        "user_id as probe_user", "group as probe_group", "1 as holds_both"
    )
    joined = join_dimension(probes, memberships, ["probe_user", "probe_group"])
    return joined.withColumn(
        "common", zero_if_null("common") + zero_if_null("holds_both")
    )
