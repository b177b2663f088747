"""The eight KPI definitions, shared by batch and streaming queries.

Input is not validated or deduplicated here, and strings are compared exactly. Null keys form their
own group, which the sinks drop. ``lateness`` applies only to streaming queries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from clicktide.functions.measures import (
    conversion_ratios,
    is_purchase,
    sketch_key,
    stage_counts,
)
from clicktide.functions.time import MINUTE, SECOND
from clicktide.operators.windows import ALLOWED_LATENESS, group_by_window
from clicktide.schema import STAGES

# Default window widths.
ITEM_WINDOW = SECOND
EVENT_RATE_WINDOW = SECOND
REVENUE_WINDOW = MINUTE
ACTIVE_USERS_WINDOW = 5 * MINUTE

# Document ID of the single row that holds the mean over all users.
GLOBAL_DOC_ID = "global"

# 4,096 registers: at most 4 KB of state per window, and a standard error of 1.6%.
_USER_SKETCH_BITS = 12


def item_window_counts(
    events: DataFrame,
    width: timedelta = ITEM_WINDOW,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> DataFrame:
    """Count events of all types per non-empty window and item."""
    counts = group_by_window(events, width, "item_id", lateness=lateness).count()
    return counts.select("window_start", "item_id", col("count").alias("events"))


def throughput_of_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute the max, min and sum of ``item_window_counts`` per item and ``keys``."""
    return counts.groupBy(*keys, "item_id").agg(
        F.max("events").alias("max_per_sec"),
        F.min("events").alias("min_per_sec"),
        F.sum("events").alias("total_interactions"),
    )


def combined_throughput() -> list[Column]:
    """Return aggregate expressions that roll up throughput across periods."""
    return [
        F.max("max_per_sec").alias("max_per_sec"),
        F.min("min_per_sec").alias("min_per_sec"),
        F.sum("total_interactions").alias("total_interactions"),
    ]


def item_throughput(events: DataFrame, width: timedelta = ITEM_WINDOW) -> DataFrame:
    """Compute each item's max, min and total event count across its non-empty windows."""
    return throughput_of_counts(item_window_counts(events, width))


def user_totals(events: DataFrame) -> DataFrame:
    """Count events of all types per user."""
    return events.groupBy("user_id").agg(count("*").alias("total_interactions"))


def mean_of_totals(totals: DataFrame) -> DataFrame:
    """Return the mean of ``user_totals`` as one row. The mean is null if there are no users."""
    mean = avg("total_interactions").alias("avg_interactions_per_user")
    return totals.agg(lit(GLOBAL_DOC_ID).alias("doc_id"), mean)


def avg_interactions(events: DataFrame) -> DataFrame:
    """Compute mean events per user, treating all null user IDs as one additional user."""
    return mean_of_totals(user_totals(events))


def item_funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Count each item's events per stage and add conversion ratios (second/first, last/second).

    The ratios use event counts and ignore event order, so they can exceed 1.
    """
    counts = events.groupBy("item_id").agg(*stage_counts(stages))
    return counts.withColumns(conversion_ratios(stages[0], stages[1], stages[-1]))


def approx_distinct_users(user_key: Column) -> Column:
    """Return an aggregate expression that estimates distinct users from their ``sketch_key``."""
    return hll_sketch_estimate(hll_sketch_agg(user_key, _USER_SKETCH_BITS))


def active_users(
    events: DataFrame,
    width: timedelta = ACTIVE_USERS_WINDOW,
    lateness: timedelta | None = ALLOWED_LATENESS,
    exact: bool = False,
) -> DataFrame:
    """Count distinct non-null users per window, using HyperLogLog unless ``exact`` (batch only)."""
    users = (
        count_distinct("user_id")
        if exact
        else approx_distinct_users(sketch_key("user_id"))
    )
    windows = group_by_window(events, width, lateness=lateness).agg(
        users.alias("active_users")
    )
    return windows.select("window_start", "active_users")


def revenue_by_window(
    events: DataFrame,
    width: timedelta = REVENUE_WINDOW,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> DataFrame:
    """Sum revenue per window with purchases. Only purchases advance this KPI's watermark."""
    windows = group_by_window(events.filter(is_purchase()), width, lateness=lateness)
    revenue = windows.agg(F.sum("price_usd").alias("sum_price_usd"))
    return revenue.select("window_start", "sum_price_usd")


def category_sales(events: DataFrame) -> DataFrame:
    """Sum units and revenue per category with purchases. Unpriced purchases count as units."""
    return (
        events.filter(is_purchase())
        .groupBy("category")
        .agg(count("*").alias("total_units"), F.sum("price_usd").alias("total_revenue"))
    )


def event_rate(
    events: DataFrame,
    width: timedelta = EVENT_RATE_WINDOW,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> DataFrame:
    """Count events of all types per non-empty window, without normalizing by window width."""
    counts = group_by_window(events, width, lateness=lateness).count()
    return counts.select("window_start", col("count").alias("rps"))
