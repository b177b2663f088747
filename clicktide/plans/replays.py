"""Streaming jobs replayed over the history, with each ``batch_no`` as one micro-batch.

A replay reproduces the live stream's stored output and drops the same late events.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicktide.operators.codec import encode_events
from clicktide.operators.frames import union_all
from clicktide.plans import sql
from clicktide.plans.topic_streams import set_estimates_apart
from clicktide.plans.work import WorkFolder
from clicktide.session import run_concurrently
from clicktide.sinks import results
from clicktide.sinks.results import Result
from clicktide.sources.deliveries import Deliveries
from clicktide.sources.file_streams import stream_json_events
from clicktide.sources.tables import read_history
from clicktide.streaming.closed_windows import CLOSED_WINDOWS, start_closed_windows
from clicktide.streaming.kpis import (
    BATCH,
    KpiSettings,
    get_input_columns,
    to_batch_scope,
    start_kpis,
)
from clicktide.streaming.replay import replay


def _replay_in_batch_scope(
    history: DataFrame, work: WorkFolder, *kpis: Result
) -> list[DataFrame]:
    """Replay KPIs that share one query and return their results with ``batch_no`` after the key."""
    input_df = history.select("batch_no", *get_input_columns(kpis))
    deliveries = Deliveries(input_df, "batch_no", work / f"deliveries/{kpis[0].name}")
    events = deliveries.stream()
    settings = KpiSettings(kpis, BATCH)
    replay(
        deliveries,
        work.checkpoints,
        lambda runner: start_kpis(runner, events, work.store, settings),
    )
    batch_no = deliveries.number_of_batch("batch_id").alias("batch_no")
    return [
        work.report(to_batch_scope(kpi)).select(*kpi.keys, batch_no, *kpi.values)
        for kpi in kpis
    ]


def _to_long_format(kpi: Result, df: DataFrame, key: str) -> DataFrame:
    """Reshape a single-metric result into ``kpi``, ``key``, ``batch_no`` and ``amount`` columns."""
    return df.toDF(key, "batch_no", "amount").select(
        lit(kpi.name).alias("kpi"), key, "batch_no", col("amount").cast("double")
    )


def latest_batch_item_throughput(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each item's throughput over the one-second windows updated by its latest batch."""
    work = WorkFolder(spark, work_dir)
    return _replay_in_batch_scope(read_history(spark, data_dir), work, results.ITEM)[0]


LATEST_BATCH_ITEM_THROUGHPUT_SQL = f"""
WITH {sql.HISTORY}, changes AS (
    SELECT item_id, batch_no, sum(count(*)) OVER (PARTITION BY item_id, w ORDER BY batch_no) AS n
    FROM {sql.on_time_rows(sql.SECOND)} WHERE item_id IS NOT NULL GROUP BY item_id, w, batch_no
)
SELECT item_id, batch_no, max(n)::BIGINT AS max_per_sec, min(n)::BIGINT AS min_per_sec,
       sum(n)::BIGINT AS total_interactions
FROM changes GROUP BY item_id, batch_no
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY item_id)"""


def latest_batch_user_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count events in each user's latest batch, with the per-user average of the final batch."""
    work = WorkFolder(spark, work_dir)
    kpis = (results.USER, results.AVERAGE)
    kpi_dfs = _replay_in_batch_scope(read_history(spark, data_dir), work, *kpis)
    return union_all(
        _to_long_format(kpi, df, "doc_key") for kpi, df in zip(kpis, kpi_dfs)
    )


LATEST_BATCH_USER_TOTALS_SQL = """
WITH counts AS (SELECT user_id, batch_no, count(*)::DOUBLE AS n FROM interactions GROUP BY ALL)
SELECT 'user' AS kpi, user_id AS doc_key, max(batch_no) AS batch_no, arg_max(n, batch_no) AS amount
FROM counts WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'avg', 'global', batch_no, avg(n) FROM counts
WHERE batch_no = (SELECT max(batch_no) FROM counts) GROUP BY batch_no"""


def latest_batch_item_funnel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each item's funnel over the latest batch containing that item."""
    work = WorkFolder(spark, work_dir)
    return _replay_in_batch_scope(read_history(spark, data_dir), work, results.FUNNEL)[
        0
    ]


LATEST_BATCH_ITEM_FUNNEL_SQL = f"""
SELECT item_id, batch_no, {sql.FUNNEL_COLUMNS}
FROM interactions WHERE item_id IS NOT NULL GROUP BY item_id, batch_no
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY item_id)"""


def latest_batch_category_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each category's sales over the latest batch with a purchase in that category."""
    work = WorkFolder(spark, work_dir)
    return _replay_in_batch_scope(
        read_history(spark, data_dir), work, results.CATEGORY
    )[0]


LATEST_BATCH_CATEGORY_SALES_SQL = """
SELECT category, batch_no, count(*) AS total_units, sum(price_usd)::DOUBLE AS total_revenue
FROM interactions WHERE interaction_type = 'purchase' AND category IS NOT NULL
GROUP BY category, batch_no QUALIFY batch_no = max(batch_no) OVER (PARTITION BY category)"""


def window_revision_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the three windowed KPIs into separate append-only logs and return every revision."""
    history = read_history(spark, data_dir)
    work = WorkFolder(spark, work_dir)
    kpis = (results.EVENT_RATE, results.REVENUE, results.ACTIVE_USERS)
    replays = [partial(_replay_in_batch_scope, history, work, kpi) for kpi in kpis]
    logs = run_concurrently(spark, replays)
    revisions = [
        _to_long_format(kpi, df, "window_start") for kpi, (df,) in zip(kpis, logs)
    ]
    return set_estimates_apart(union_all(revisions))


def replay_json_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the history as JSON files, replay them as a stream and store per-second counts."""
    work = WorkFolder(spark, work_dir)
    lines = encode_events(read_history(spark, data_dir), "batch_no")
    deliveries = Deliveries(lines, "batch_no", work / "deliveries/json", "text")
    settings = KpiSettings((results.EVENT_RATE,))
    events = stream_json_events(
        spark, deliveries.inbox, get_input_columns(settings.results)
    )
    replay(
        deliveries,
        work.checkpoints,
        lambda runner: start_kpis(runner, events, work.store, settings),
    )
    return work.report(results.EVENT_RATE)


REPLAY_JSON_FILES_SQL = f"""
WITH {sql.HISTORY}
SELECT make_timestamp(w) AS window_start, count(*) AS rps
FROM {sql.on_time_rows(sql.SECOND)} GROUP BY w"""


def stream_closed_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit event and exact active user counts once per five-minute window, when it closes."""
    work = WorkFolder(spark, work_dir)
    input_df = read_history(spark, data_dir).select("batch_no", "user_id", "event_time")
    deliveries = Deliveries(
        input_df, "batch_no", work / f"deliveries/{CLOSED_WINDOWS.name}"
    )
    events = deliveries.stream()
    sink = work.store.table(CLOSED_WINDOWS)
    replay(
        deliveries,
        work.checkpoints,
        lambda runner: start_closed_windows(runner, events, sink),
    )
    return work.report(CLOSED_WINDOWS)


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {sql.HISTORY}
SELECT make_timestamp(w) AS window_start, count(*) AS events,
       count(DISTINCT user_id) AS active_users
FROM {sql.on_time_rows(5 * sql.MINUTE)}
WHERE w + {5 * sql.MINUTE} <= (SELECT max(t) FROM e) - {60 * sql.SECOND} GROUP BY w"""
