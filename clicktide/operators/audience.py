"""Exact counts of active, new and retained users.

Rows are reduced to one per user and day or week before being partitioned by user.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    lead,
    least,
    lit,
    when,
)

from clicktide.functions.measures import (
    all_not_null,
    is_purchase,
    zero_if_null,
    purchase_revenue,
)
from clicktide.functions.time import (
    DAY,
    week_start_date,
    utc_date,
    window_index,
    window_start,
)
from clicktide.operators.kpis import ACTIVE_USERS_WINDOW
from clicktide.workspace import materialize


def active_and_new_users(
    events: DataFrame, window_size: timedelta = ACTIVE_USERS_WINDOW
) -> DataFrame:
    """Count distinct active users and first-time users per non-empty window."""
    user_windows = events.filter(all_not_null("event_time")).select(
        window_start("event_time", window_size).alias("window_start"), "user_id"
    )
    active_users = user_windows.groupBy("window_start").agg(
        count_distinct("user_id").alias("active_users")
    )
    new_users = (
        user_windows.groupBy("user_id")
        .agg(F.min("window_start").alias("window_start"))
        .groupBy("window_start")
        .agg(count("user_id").alias("new_users"))
    )
    return active_users.join(new_users, "window_start", "left").fillna({"new_users": 0})


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    user_weeks = (
        events.filter(all_not_null("user_id", "event_time"))
        .select("user_id", week_start_date(utc_date("event_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    active_users = user_weeks.groupBy("cohort_week", week_no).agg(
        count("*").alias("active_users")
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts = active_users.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn("retention", col("active_users") / col("cohort_size"))


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users over the trailing ``spans`` calendar days, for each day with events.

    Each active day opens an interval that ends after the span or at the user's next active day.
    A user's intervals never overlap, so a running sum over their starts and ends counts each user
    once, without exploding to a row per day. ``stickiness`` is first span's count over the last's.
    """
    day = col("day")
    count_columns = [f"users_{span}d" for span in spans]
    active_days = (
        events.filter(all_not_null("user_id", "event_time"))
        .select("user_id", window_index("event_time", DAY).alias("day"))
        .distinct()
    )
    gap_days = lead(day).over(Window.partitionBy("user_id").orderBy(day)) - day
    intervals = (
        active_days.withColumn("pause", least(gap_days, lit(max(spans))))
        .groupBy("day", "pause")
        .count()
        .withColumn("span", explode(lit(list(spans))))
    )
    deltas = (
        intervals.selectExpr(
            "span",
            "stack(2, day, count, day + least(pause, span), -count) as (day, change)",
        )
        .groupBy("day")
        .agg(
            bool_or(col("change") > 0).alias("has_events"),
            *(
                F.sum(when(col("span") == span, col("change"))).alias(name)
                for span, name in zip(spans, count_columns)
            ),
        )
    )
    # An unpartitioned window is safe: there is one row per day, regardless of the user count.
    running_window = Window.orderBy(day)
    return (
        deltas.withColumns(
            {name: F.sum(name).over(running_window) for name in count_columns}
        )
        .filter("has_events")
        .select(
            date_from_unix_date(day.cast("int")).alias("event_date"),
            *count_columns,
            (col(count_columns[0]) / col(count_columns[-1])).alias("stickiness"),
        )
    )


def shopper_profiles(events: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Summarize each user in ``shoppers`` or ``events``, with activity relative to the mean."""
    activity = materialize(
        events.groupBy("user_id").agg(
            count("*").alias("total_interactions"),
            count_distinct("session_id").alias("sessions"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("revenue"),
            F.max("event_time").alias("last_seen"),
        )
    )
    mean_interactions = activity.agg(avg("total_interactions")).scalar()
    listed_users = shoppers.select("user_id").distinct().withColumn("listed", lit(True))
    metric_columns = ("total_interactions", "sessions", "purchases", "revenue")
    return (
        activity.join(listed_users, "user_id", "full")
        .filter(all_not_null("user_id"))
        .select(
            "user_id",
            col("listed").isNotNull().alias("listed"),
            *(zero_if_null(name).alias(name) for name in metric_columns),
            "last_seen",
            (zero_if_null("total_interactions") / mean_interactions).alias(
                "vs_average"
            ),
        )
    )
