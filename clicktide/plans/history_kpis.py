"""Batch plans for the eight KPIs. No watermark or deduplication is applied to the history."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.maintenance.backfill import backfill, list_metrics
from clicktide.maintenance.reconcile import ADDITIVE_RESULTS, reconcile
from clicktide.operators import kpis
from clicktide.operators.frames import cast_decimals_to_double
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.sources.feeds import adapt_activity_feed
from clicktide.sources.tables import read_history, read_table

_WITH_KPIS = f"WITH {sql.HISTORY}, {sql.KPIS}"


def item_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's total events and its max and min events per non-empty second."""
    return kpis.item_throughput(read_history(spark, data_dir))


ITEM_THROUGHPUT_SQL = f"{_WITH_KPIS} SELECT * FROM item_kpi"


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user."""
    return kpis.user_totals(read_history(spark, data_dir))


USER_TOTALS_SQL = f"{_WITH_KPIS} SELECT * FROM user_kpi"


def avg_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of events per user."""
    return kpis.avg_interactions(read_history(spark, data_dir))


AVG_INTERACTIONS_SQL = f"{_WITH_KPIS} SELECT * FROM avg_kpi"


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, clicks, cart adds and purchases per item, with two conversion rates."""
    return kpis.item_funnel(read_history(spark, data_dir))


ITEM_FUNNEL_SQL = f"{_WITH_KPIS} SELECT * FROM funnel_kpi"


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per five-minute window without shuffling user IDs."""
    return kpis.active_users(read_history(spark, data_dir))


def revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue for each one-minute window that contains a purchase."""
    return cast_decimals_to_double(
        kpis.revenue_by_window(read_history(spark, data_dir))
    )


REVENUE_PER_MINUTE_SQL = f"{_WITH_KPIS} SELECT * FROM revenue_kpi"


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and revenue per category."""
    return cast_decimals_to_double(kpis.category_sales(read_history(spark, data_dir)))


CATEGORY_SALES_SQL = f"{_WITH_KPIS} SELECT * FROM category_kpi"


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in each non-empty one-second window."""
    return kpis.event_rate(read_history(spark, data_dir))


EVENT_RATE_SQL = f"{_WITH_KPIS} SELECT * FROM rps_kpi"


def adapted_feed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item funnel from the external activity feed in the ``events`` table."""
    return kpis.item_funnel(adapt_activity_feed(read_table(spark, data_dir, "events")))


ADAPTED_FEED_FUNNEL_SQL = f"""
WITH feed AS (
    SELECT event_type, CASE WHEN json_valid(props) THEN props ->> '$.k' END AS k FROM events
), e AS (
    SELECT if(regexp_full_match(k, '[0-9]{{1,3}}'), 'item_' || lpad(k, 3, '0'), NULL) AS item_id,
           if(event_type = 'signup', 'add_to_cart', event_type) AS interaction_type
    FROM feed
)
SELECT item_id, {sql.FUNNEL_COLUMNS} FROM e GROUP BY item_id"""


def kpi_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill all eight KPIs from the history and return every stored metric."""
    store = WorkFolder(spark, work_dir).store
    backfill(read_history(spark, data_dir), store)
    return list_metrics(store)


def _build_metrics_sql(kpi: str, key: str, metrics: str) -> str:
    doc_key = f"epoch_us({key}) // {sql.SECOND}" if key == "window_start" else key
    return f"""
    SELECT '{kpi}' AS kpi, ({doc_key})::VARCHAR AS doc_key, metric, amount::DOUBLE AS amount
    FROM {kpi}_kpi UNPIVOT INCLUDE NULLS (amount FOR metric IN ({metrics}))
    WHERE {key} IS NOT NULL AND EXISTS (FROM e)"""


KPI_BACKFILL_SQL = _WITH_KPIS + " UNION ALL ".join(
    [
        _build_metrics_sql(
            "item", "item_id", "max_per_sec, min_per_sec, total_interactions"
        ),
        _build_metrics_sql("user", "user_id", "total_interactions"),
        _build_metrics_sql("avg", "doc_id", "avg_interactions_per_user"),
        _build_metrics_sql("funnel", "item_id", "COLUMNS(* EXCLUDE (item_id))"),
        _build_metrics_sql("active_users", "window_start", "active_users"),
        _build_metrics_sql("revenue", "window_start", "sum_price_usd"),
        _build_metrics_sql("category", "category", "total_units, total_revenue"),
        _build_metrics_sql("rps", "window_start", "rps"),
    ]
)


def kpi_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the six additive KPIs and reconcile them with the history, raising on a mismatch."""
    history = read_history(spark, data_dir)
    store = WorkFolder(spark, work_dir).store
    backfill(history, store, ADDITIVE_RESULTS)
    return cast_decimals_to_double(reconcile(history, store))


KPI_RECONCILIATION_SQL = f"""
WITH {sql.HISTORY}, parts AS (
    SELECT unnest([
        {{kpi: 'item', part: 1, lost: item_id IS NULL OR t IS NULL}},
        {{kpi: 'user', part: 1, lost: user_id IS NULL}},
        {{kpi: 'rps', part: 1, lost: t IS NULL}},
        {{kpi: 'funnel', part: if(interaction_type = 'purchase', 1, 0), lost: item_id IS NULL}},
        {{kpi: 'revenue', part: if(interaction_type = 'purchase', price_usd, 0), lost: t IS NULL}},
        {{kpi: 'category', part: if(interaction_type = 'purchase', price_usd, 0),
          lost: category IS NULL}}
    ], recursive := true) FROM e
)
SELECT kpi, coalesce(sum(part), 0)::DOUBLE AS source_total,
       coalesce(sum(part) FILTER (lost), 0)::DOUBLE AS left_out,
       coalesce(sum(part) FILTER (NOT lost), 0)::DOUBLE AS stored_total
FROM (SELECT unnest(['item', 'user', 'rps', 'funnel', 'revenue', 'category']) AS kpi)
LEFT JOIN parts USING (kpi) GROUP BY kpi"""
