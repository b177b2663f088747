"""Aggregations of KPI results for the five dashboard panels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from clicktide.functions.measures import zero_if_null
from clicktide.functions.time import DAY, HOUR, MINUTE, WEEK, window_start
from clicktide.operators.frames import union_all
from clicktide.operators.ranking import top_n
from clicktide.operators.windows import filter_time_range

# Supported histogram bucket widths, and the target maximum number of buckets.
HISTOGRAM_INTERVALS = (
    5 * MINUTE,
    30 * MINUTE,
    HOUR,
    3 * HOUR,
    12 * HOUR,
    DAY,
    WEEK,
    30 * DAY,
)
MAX_BUCKETS = 100


def engagement_tile(engagement: DataFrame) -> DataFrame:
    """Return the mean number of events per user as a single row."""
    return engagement.agg(
        F.max("avg_interactions_per_user").alias("avg_interactions_per_user")
    )


def peak_tile(throughput: DataFrame) -> DataFrame:
    """Return the peak events per second of any single item, not the site-wide peak."""
    items = throughput.filter(col("item_id").isNotNull())
    return items.agg(F.max("max_per_sec").alias("peak_per_sec"))


def top_categories(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` categories by revenue and the sum of the rest, each with its share."""
    revenue = sales.withColumn("total_revenue", zero_if_null("total_revenue"))
    return top_n(revenue, "category", "total_revenue", n, F.sum, share=True)


def top_items(throughput: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` items by peak throughput and the highest peak among the rest."""
    return top_n(throughput, "item_id", "max_per_sec", n, F.max)


def auto_interval(lookback: timedelta) -> timedelta:
    """Return the smallest interval covering ``lookback`` in ``MAX_BUCKETS``, else the largest."""
    candidates = [
        interval
        for interval in HISTOGRAM_INTERVALS
        if interval * MAX_BUCKETS >= lookback
    ]
    return candidates[0] if candidates else HISTOGRAM_INTERVALS[-1]


def active_users_histogram(
    active_users: DataFrame,
    now: datetime,
    lookback: timedelta = DAY,
    interval: timedelta | None = None,
) -> DataFrame:
    """Sum active users per bucket over the ``lookback`` period; a user counts once per window."""
    bucket = window_start("window_start", interval or auto_interval(lookback))
    return (
        filter_time_range(active_users, "window_start", now, lookback)
        .groupBy(bucket.alias("bucket_start"))
        .agg(F.sum("active_users").alias("active_users"))
    )


def all_panels(
    engagement: DataFrame,
    throughput: DataFrame,
    sales: DataFrame,
    active_users: DataFrame,
    now: datetime,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Union the five panels into one table of ``panel, position, label, amount, share``.

    Only the histogram is filtered by time range, since the other inputs have no time column.
    """

    def panel_columns(panel: str, position: Column, amount_column: str) -> list[Column]:
        return [
            lit(panel).alias("panel"),
            position.cast("long").alias("position"),
            col(amount_column).cast("double").alias("amount"),
        ]

    tile_position, rank = lit(1), col("rank")
    panels = [
        engagement_tile(engagement).select(
            *panel_columns("engagement", tile_position, "avg_interactions_per_user")
        ),
        peak_tile(throughput).select(
            *panel_columns("peak", tile_position, "peak_per_sec")
        ),
        top_categories(sales).select(
            *panel_columns("categories", rank, "total_revenue"),
            col("category").alias("label"),
            "share"
        ),
        top_items(throughput).select(
            *panel_columns("items", rank, "max_per_sec"), col("item_id").alias("label")
        ),
        active_users_histogram(active_users, now, lookback).select(
            *panel_columns("active_users", unix_seconds("bucket_start"), "active_users")
        ),
    ]
    return union_all(panels).select("panel", "position", "label", "amount", "share")
