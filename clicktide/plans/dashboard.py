"""Dashboard and panel reports. *Now* is the latest arrival time in the event history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicktide.functions.time import DAY, EPOCH, MINUTE, WEEK
from clicktide.maintenance.backfill import backfill
from clicktide.maintenance.dashboard import DASHBOARD_INPUTS, PANELS, refresh_dashboard
from clicktide.maintenance.weekly import (
    store_weekly_throughput,
    aggregate_stored_throughput,
)
from clicktide.operators import dashboard, kpis
from clicktide.operators.frames import latest, cast_decimals_to_double, union_all
from clicktide.operators.windows import filter_time_range
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.session import run_concurrently
from clicktide.sinks.results import USER
from clicktide.sources.tables import read_history
from clicktide.workspace import materialize

# Relative time ranges supported by the histogram.
TIME_RANGES = (15 * MINUTE, DAY, WEEK, 30 * DAY)

_WITH_PANELS = f"""
WITH {sql.HISTORY}, {sql.KPIS},
revenues AS (
    SELECT category, coalesce(sum(price_usd), 0) AS total_revenue
    FROM e WHERE interaction_type = 'purchase' GROUP BY category
),
categories AS (
    SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue),
           total_revenue / nullif(sum(total_revenue) OVER (), 0) AS share
    FROM {sql.top_n_with_other("revenues", "category", "total_revenue", 5, "sum")}
),
items AS {sql.top_n_with_other("item_kpi", "item_id", "max_per_sec", 10, "max")},
aged_windows AS (
    SELECT epoch_us(window_start) AS t, active_users,
           (SELECT max(arrived) FROM e) - epoch_us(window_start) AS age
    FROM active_users_kpi
)"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue plus an Other row, each with its revenue share."""
    sales = kpis.category_sales(read_history(spark, data_dir))
    return cast_decimals_to_double(dashboard.top_categories(sales))


TOP_CATEGORIES_SQL = f"{_WITH_PANELS} SELECT * FROM categories"


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by one-second peak, plus the highest remaining peak as Other."""
    return dashboard.top_items(kpis.item_throughput(read_history(spark, data_dir)))


TOP_ITEMS_SQL = f"{_WITH_PANELS} SELECT * FROM items"


def active_users_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active users over four time ranges, choosing each bucket width automatically."""
    history = read_history(spark, data_dir)
    now = latest(history, "arrived_at") or EPOCH
    # Pad the range, because a window starting at ``now`` also covers later event times.
    margin = kpis.ACTIVE_USERS_WINDOW
    recent_events = filter_time_range(
        history, "event_time", now + margin, max(TIME_RANGES) + margin
    )
    window_counts = materialize(kpis.active_users(recent_events, exact=True))

    def build_histogram(lookback: timedelta) -> DataFrame:
        return dashboard.active_users_histogram(window_counts, now, lookback).select(
            lit(lookback // MINUTE).alias("lookback_minutes"),
            "bucket_start",
            lit(dashboard.auto_interval(lookback) // MINUTE).alias("interval_minutes"),
            "active_users",
        )

    return union_all(map(build_histogram, TIME_RANGES))


ACTIVE_USERS_HISTOGRAM_SQL = f"""{_WITH_PANELS},
ranges(lookback_minutes, interval_minutes) AS (
    VALUES (15, 5), (1440, 30), (10080, 180), (43200, 720)
)
SELECT lookback_minutes,
       make_timestamp({sql.floor_to(f"(interval_minutes::BIGINT * {sql.MINUTE})")}) AS bucket_start,
       interval_minutes, sum(active_users)::BIGINT AS active_users
FROM aged_windows JOIN ranges ON age BETWEEN 0 AND lookback_minutes::BIGINT * {sql.MINUTE}
GROUP BY ALL"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the dashboard's four input KPIs, then compute and store its five panels."""
    history = read_history(spark, data_dir)
    work = WorkFolder(spark, work_dir)
    backfill(history, work.store, DASHBOARD_INPUTS)
    refresh_dashboard(
        work.store, work.store.table(PANELS), latest(history, "arrived_at") or EPOCH
    )
    return work.report(PANELS)


DASHBOARD_REFRESH_SQL = f"""{_WITH_PANELS}
SELECT 'engagement' AS panel, 1::BIGINT AS position, NULL::VARCHAR AS label,
       avg_interactions_per_user AS amount, NULL::DOUBLE AS share FROM avg_kpi
UNION ALL SELECT 'peak', 1, NULL, max(max_per_sec), NULL FROM items
UNION ALL SELECT 'items', rank, item_id, max_per_sec, NULL FROM items
UNION ALL SELECT 'categories', rank, category, total_revenue, share FROM categories
UNION ALL
SELECT 'active_users', {sql.floor_to(30 * sql.MINUTE)} // {sql.SECOND}, NULL,
       sum(active_users), NULL
FROM aged_windows WHERE age BETWEEN 0 AND {sql.DAY} GROUP BY 2"""


def wildcard_result_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store weekly item throughput alongside user totals, then aggregate all ``item*`` results."""
    history = read_history(spark, data_dir)
    store = WorkFolder(spark, work_dir).store
    run_concurrently(
        spark,
        [
            lambda: store_weekly_throughput(history, store),
            lambda: backfill(history, store, [USER]),
        ],
    )
    return aggregate_stored_throughput(store, "item*")


WILDCARD_RESULT_SCAN_SQL = f"""
WITH {sql.HISTORY}, {sql.KPIS},
seconds AS (
    SELECT *, 'item_' || {sql.monday_of("w")} AS result FROM item_seconds WHERE item_id IS NOT NULL
)
SELECT item_id, count(DISTINCT result) AS results, max(n) AS max_per_sec, min(n) AS min_per_sec,
       sum(n)::BIGINT AS total_interactions, first(result ORDER BY n DESC, result) AS peak_result
FROM seconds GROUP BY item_id"""
