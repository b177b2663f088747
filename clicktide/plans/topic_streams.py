"""Streaming jobs on the raw topic. Each processes the backlog and returns its stored result.

Rerunning a job with the same ``work_dir`` resumes from its checkpoint and reads only new messages.
The backlog runs as one micro-batch unless ``files_per_batch`` splits it; results are the same.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clicktide.maintenance.backfill import list_metrics
from clicktide.operators.codec import decode_events, decode_purchases
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.sinks import results
from clicktide.sources.file_streams import build_batch_options
from clicktide.sources.tables import (
    MESSAGE_TABLE,
    read_catalog,
    read_history,
    read_messages,
)
from clicktide.sources.topics import EARLIEST
from clicktide.streaming import leaderboards, sales
from clicktide.streaming.kpis import KpiSettings
from clicktide.streaming.service import ServiceSettings, run_service, seed_service

_WITH_KPIS = f"WITH {sql.TOPIC}, {sql.KPIS}"

_DEFAULT_BATCHES = 3
_MAX_MESSAGES_PER_FILE = 250_000

_METRIC = ["kpi", "doc_key", "metric"]
_SEEDED = results.Result(
    "seeded", "kpi string, doc_key string, metric string, seeded double"
)


def _backlog(
    work: WorkFolder, data_dir: str, max_files: int | None, **settings
) -> ServiceSettings:
    defaults = {
        "source": data_dir,
        "topic": MESSAGE_TABLE,
        "target": work.results,
        "checkpoint_root": work.checkpoints,
        "start": EARLIEST,
        "interval": None,
        "source_options": build_batch_options(max_files),
    }
    return ServiceSettings(**defaults | settings)


def _copy_topic(work: WorkFolder, data_dir: str, batch_size: int) -> int:
    """Incrementally copy the topic into ``work`` and return the number of files per micro-batch.

    A file stream splits only at file boundaries, so no output file exceeds ``batch_size`` rows.
    """
    num_files = math.ceil(batch_size / _MAX_MESSAGES_PER_FILE)
    options = {
        "path": work / f"{MESSAGE_TABLE}.parquet",
        "maxRecordsPerFile": batch_size // num_files,
    }
    writer = work.subscribe(data_dir).writeStream.format("parquet").options(**options)
    with work.runner() as runner:
        runner.start_writer("topic_copy", writer).awaitTermination()
    return num_files


def _serve_one(
    work: WorkFolder, data_dir: str, files_per_batch: int | None, result: results.Result
) -> DataFrame:
    run_service(
        work.spark,
        _backlog(work, data_dir, files_per_batch, kpis=KpiSettings((result,))),
    )
    return work.report(result)


def set_estimates_apart(metrics_df: DataFrame) -> DataFrame:
    """Move active-user counts from ``amount`` to ``estimate`` to mark them as approximate."""
    is_estimate = col("kpi") == results.ACTIVE_USERS.name
    amount = col("amount")
    estimate = when(is_estimate, amount).cast("long")
    return metrics_df.withColumns(
        {"amount": when(~is_estimate, amount), "estimate": estimate}
    )


def kpi_service(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the service with all eight KPIs and return every stored metric."""
    work = WorkFolder(spark, work_dir)
    run_service(spark, _backlog(work, data_dir, files_per_batch))
    return set_estimates_apart(list_metrics(work.store))


def stream_deduplicated_kpis(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    within_seconds: float = 600,
) -> DataFrame:
    """Run the full service, deduplicating events within ``within_seconds`` (default 10 minutes)."""
    work = WorkFolder(spark, work_dir)
    dedup_window = timedelta(seconds=float(within_seconds))
    run_service(
        spark,
        _backlog(work, data_dir, files_per_batch, deduplicate_within=dedup_window),
    )
    return set_estimates_apart(list_metrics(work.store))


def backfill_handover(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Seed all eight KPIs from historical events, then continue streaming from the topic.

    Returns every stored metric with its initial ``seeded`` value. The recorded topic is copied into
    files sized for micro-batches of about ``batch_size`` messages (default: a third of the topic).
    """
    work = WorkFolder(spark, work_dir)
    rows_per_batch = (
        int(batch_size or 0)
        or read_messages(spark, data_dir).count() // _DEFAULT_BATCHES + 1
    )
    settings = _backlog(work, work.path, _copy_topic(work, data_dir, rows_per_batch))
    if not work.store.table(_SEEDED).is_written():
        seed_service(read_history(spark, data_dir), settings)
        seeded_df = set_estimates_apart(list_metrics(work.store))
        work.store.table(_SEEDED).replace(
            seeded_df.withColumnRenamed("amount", "seeded")
        )
    run_service(spark, settings)
    final_df = set_estimates_apart(list_metrics(work.store))
    return work.store.read(_SEEDED).join(final_df, _METRIC, "right")


def stream_item_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each item's maximum and minimum events per second and total event count."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.ITEM
    )


STREAM_ITEM_THROUGHPUT_SQL = (
    f"{_WITH_KPIS} SELECT * FROM item_kpi WHERE item_id IS NOT NULL"
)


def stream_user_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the event count per user."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.USER
    )


STREAM_USER_TOTALS_SQL = (
    f"{_WITH_KPIS} SELECT * FROM user_kpi WHERE user_id IS NOT NULL"
)


def stream_avg_interactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the average number of events per user."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.AVERAGE
    )


STREAM_AVG_INTERACTIONS_SQL = (
    f"{_WITH_KPIS} SELECT * FROM avg_kpi WHERE EXISTS (FROM e)"
)


def stream_item_funnel(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain funnel counts and conversion rates per item."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.FUNNEL
    )


STREAM_ITEM_FUNNEL_SQL = (
    f"{_WITH_KPIS} SELECT * FROM funnel_kpi WHERE item_id IS NOT NULL"
)


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the approximate distinct user count per five-minute window."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.ACTIVE_USERS
    )


def stream_revenue_per_minute(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain total revenue per minute."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.REVENUE
    )


STREAM_REVENUE_PER_MINUTE_SQL = f"{_WITH_KPIS} SELECT * FROM revenue_kpi"


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain units sold and revenue per category."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.CATEGORY
    )


STREAM_CATEGORY_SALES_SQL = (
    f"{_WITH_KPIS} SELECT * FROM category_kpi WHERE category IS NOT NULL"
)


def stream_event_rate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the event count per second."""
    return _serve_one(
        WorkFolder(spark, work_dir), data_dir, files_per_batch, results.EVENT_RATE
    )


STREAM_EVENT_RATE_SQL = f"{_WITH_KPIS} SELECT * FROM rps_kpi"


def stream_deduplicated_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sales per category, deduplicating redelivered purchases."""
    work = WorkFolder(spark, work_dir)
    with work.runner() as runner:
        purchases_df = decode_purchases(work.subscribe(data_dir, files_per_batch))
        sales.start_deduplicated_sales(
            runner, purchases_df, work.store.table(results.CATEGORY)
        )
        runner.wait()
    return work.report(results.CATEGORY)


STREAM_DEDUPLICATED_SALES_SQL = f"""
WITH {sql.TOPIC}, counted AS (
    SELECT * FROM e WHERE interaction_type = 'purchase'
    QUALIFY session_id IS NULL OR event_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY session_id, event_id ORDER BY arrived, partition_no, msg_offset)
)
SELECT category, count(*) AS total_units, sum(price_usd)::DOUBLE AS total_revenue
FROM counted WHERE category IS NOT NULL GROUP BY category"""


def stream_enriched_sales(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly sales per catalog category, including the discount from list price."""
    work = WorkFolder(spark, work_dir)
    with work.runner() as runner:
        purchases_df = decode_purchases(work.subscribe(data_dir, files_per_batch))
        catalog_df = read_catalog(spark, data_dir)
        sales.start_catalog_sales(
            runner, purchases_df, catalog_df, work.store.table(sales.CATALOG_SALES)
        )
        runner.wait()
    return work.report(sales.CATALOG_SALES)


STREAM_ENRICHED_SALES_SQL = f"""
WITH {sql.TOPIC}
SELECT make_timestamp({sql.floor_to(sql.HOUR)}) AS window_start,
       coalesce(c.category, 'unknown') AS category, count(*) AS total_units,
       coalesce(sum(e.price_usd), 0)::DOUBLE AS total_revenue,
       coalesce(sum(c.price_usd - e.price_usd), 0)::DOUBLE AS discount
FROM e LEFT JOIN item_catalog c USING (item_id)
WHERE interaction_type = 'purchase' AND t IS NOT NULL GROUP BY 1, 2"""


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the top three items by event count in one-hour windows sliding every 15 minutes."""
    work = WorkFolder(spark, work_dir)
    with work.runner() as runner:
        events_df = decode_events(
            work.subscribe(data_dir, files_per_batch), ["item_id", "event_time"]
        )
        leaderboards.start_trending_items(
            runner, events_df, work.store.table(leaderboards.TRENDING)
        )
        runner.wait()
    return work.report(leaderboards.TRENDING)


STREAM_TRENDING_ITEMS_SQL = f"""
WITH {sql.TOPIC}, windows AS (
    SELECT item_id, {sql.floor_to(15 * sql.MINUTE)} - unnest(range(4)) * {15 * sql.MINUTE} AS w
    FROM e WHERE item_id IS NOT NULL AND t IS NOT NULL
)
SELECT make_timestamp(w) AS window_start,
       row_number() OVER (PARTITION BY w ORDER BY count(*) DESC, item_id)::INTEGER AS rank,
       item_id, count(*) AS events
FROM windows GROUP BY w, item_id QUALIFY rank <= 3"""


def stream_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the items that account for at least 0.5% of all events, using 2,000 counters."""
    work = WorkFolder(spark, work_dir)
    with work.runner() as runner:
        events_df = decode_events(
            work.subscribe(data_dir, files_per_batch), ["item_id"]
        )
        sink = work.store.table(leaderboards.HEAVY_HITTERS)
        leaderboards.start_heavy_hitters(runner, events_df, sink)
        runner.wait()
    return work.report(leaderboards.HEAVY_HITTERS)
