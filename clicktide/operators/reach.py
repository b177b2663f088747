"""Approximate distinct user counts using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from clicktide.functions.measures import all_not_null, sketch_key
from clicktide.functions.time import week_start_date, utc_date
from clicktide.operators.skew import join_dimension, explode_sequence, with_running_sums

# 16,384 registers or samples per sketch, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def daily_audiences(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users (at most 16 KB) per UTC day and category."""
    return (
        events.filter(all_not_null("user_id", "category", "event_time"))
        .groupBy(utc_date("event_time").alias("event_date"), "category")
        .agg(
            hll_sketch_agg(sketch_key("user_id"), SKETCH_LG_CONFIG_K).alias("audience")
        )
    )


def reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall users per category by merging ``daily_audiences``."""
    periods = daily_sketches.withColumn(
        "monday", week_start_date("event_date")
    ).selectExpr(
        "*",
        "stack(3, 'day', event_date, 'week', monday, 'all', null) as (grain, period)",
    )
    reach = periods.groupBy("grain", "period", "category").agg(
        coalesce("period", F.min("event_date")).alias("period_start"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("users"),
    )
    return reach.select("grain", "period_start", "category", "users")


def audience_overlap(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate union and intersection user counts for each pair of catalog categories with users.

    Events are aggregated into one theta sketch per category. Only the sketches are self-joined,
    one pair per output row, which avoids a self-join on users or events.
    """
    categories = catalog.filter(all_not_null("category")).select("item_id", "category")
    valid_events = events.filter(all_not_null("user_id", "item_id"))
    visits = valid_events.select("item_id", sketch_key("user_id").alias("user"))
    sketches = (
        join_dimension(visits, categories, ["item_id"], "inner")
        .groupBy("category")
        .agg(theta_sketch_agg("user", SKETCH_LG_CONFIG_K).alias("audience"))
    )
    indexed = with_running_sums(sketches, [], [col("category")], {"number": lit(1)})

    def with_suffix(suffix: str) -> DataFrame:
        return indexed.toDF(*(f"{name}_{suffix}" for name in indexed.columns))

    right = with_suffix("b").filter(col("number_b") > 1)
    pairs = explode_sequence(right, "number_a", col("number_b") - 1).join(
        with_suffix("a"), "number_a"
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_LG_CONFIG_K)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    shared_users = least(intersection_size, "either_users").alias("shared_users")
    estimates = pairs.withColumn("either_users", union_size)
    return estimates.select("category_a", "category_b", "either_users", shared_users)
