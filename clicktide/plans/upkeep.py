"""Scheduled maintenance of stored results: incremental upserts, compaction, repair, retention."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from clicktide.functions.time import DAY, EPOCH, MICROSECOND
from clicktide.maintenance.backfill import backfill
from clicktide.maintenance.incremental import USER_TOTALS_WITH_AUDIT, upsert_user_totals
from clicktide.maintenance.repair import (
    LATE_PURCHASES,
    repair_revenue,
    separate_late_purchases,
)
from clicktide.maintenance.retention import TIME_SERIES, read_series, summarize_before
from clicktide.maintenance.revisions import (
    REVISION_LOG,
    active_user_revisions,
    compact_revisions,
)
from clicktide.operators.frames import latest, cast_decimals_to_double, union_all
from clicktide.plans import sql
from clicktide.plans.work import WorkFolder
from clicktide.session import run_concurrently
from clicktide.sinks.results import REVENUE
from clicktide.sources.tables import read_history


def stamped_incremental_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert user totals batch by batch, using each batch's latest arrival as ``written_at``."""
    history_df = read_history(spark, data_dir)
    work = WorkFolder(spark, work_dir)
    totals_table = work.store.table(USER_TOTALS_WITH_AUDIT)
    # Safe to collect: there is only one row per batch.
    batches = (
        history_df.groupBy("batch_no").agg(unix_micros(F.max("arrived_at"))).collect()
    )
    for batch_no, latest_arrival_us in sorted(batches):
        batch_df = history_df.filter(col("batch_no") == batch_no)
        upsert_user_totals(
            batch_df,
            batch_no,
            totals_table,
            written_at=EPOCH + latest_arrival_us * MICROSECOND,
        )
    return work.report(USER_TOTALS_WITH_AUDIT)


STAMPED_INCREMENTAL_UPSERT_SQL = f"""
WITH {sql.HISTORY}, runs AS (SELECT *, max(arrived) OVER (PARTITION BY batch_no) AS stamp FROM e)
SELECT user_id, count(*) AS total_interactions, count(DISTINCT batch_no) AS writes,
       make_timestamp(arg_max(stamp, batch_no)) AS written_at
FROM runs WHERE user_id IS NOT NULL GROUP BY user_id"""


def compact_revision_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log each batch's revisions to the active-user windows, then compact the log."""
    work = WorkFolder(spark, work_dir)
    log_table = work.store.table(REVISION_LOG)
    log_table.replace(active_user_revisions(read_history(spark, data_dir)))
    compact_revisions(log_table)
    return work.report(REVISION_LOG)


COMPACT_REVISION_LOG_SQL = f"""
WITH {sql.HISTORY}, timed AS (
    SELECT {sql.floor_to(5 * sql.MINUTE)} AS w, batch_no, user_id FROM e WHERE t IS NOT NULL
), log AS (
    SELECT r.w, r.batch_no, count(DISTINCT user_id) AS users
    FROM (SELECT DISTINCT w, batch_no FROM timed) r
    JOIN timed ON timed.w = r.w AND timed.batch_no <= r.batch_no GROUP BY ALL
)
SELECT make_timestamp(w) AS window_start, max(batch_no) AS batch_no,
       arg_max(users, batch_no) AS active_users, count(*) AS revisions,
       (sum(users) - active_users)::BIGINT AS overcount
FROM log GROUP BY w"""


def late_data_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store per-minute revenue as the stream would, then add the late purchases it dropped."""
    store = WorkFolder(spark, work_dir).store
    separate_late_purchases(read_history(spark, data_dir), store)
    repaired_df = repair_revenue(
        store.table(REVENUE), store.read(LATE_PURCHASES), repair_id="history"
    )
    return cast_decimals_to_double(repaired_df)


LATE_DATA_REPAIR_SQL = f"""
WITH {sql.HISTORY}, p AS (FROM e WHERE interaction_type = 'purchase' AND t IS NOT NULL)
SELECT make_timestamp({sql.floor_to(sql.MINUTE)}) AS window_start,
       count(*) FILTER ({sql.is_late(sql.MINUTE)}) AS late_purchases,
       (sum(price_usd) FILTER (NOT {sql.is_late(sql.MINUTE)}))::DOUBLE AS revenue_before,
       sum(price_usd)::DOUBLE AS revenue_after
FROM {sql.with_watermark("p")} GROUP BY 1 HAVING late_purchases > 0"""


def time_series_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Downsample windows before ``cutoff`` to hourly summaries in the three stored time series.

    Missing series are first backfilled from historical events. ``cutoff`` defaults to the day
    before the latest arrival, which keeps the dashboard's 24 hours at full resolution.
    """
    history_df = read_history(spark, data_dir)
    store = WorkFolder(spark, work_dir).store
    backfill(
        history_df,
        store,
        [kpi for kpi in TIME_SERIES if not store.table(kpi).is_written()],
    )
    cutoff_date = date.fromisoformat(
        str(cutoff or ((latest(history_df, "arrived_at") or EPOCH) - DAY).date())
    )
    run_concurrently(
        spark,
        [partial(summarize_before, store, kpi, cutoff_date) for kpi in TIME_SERIES],
    )
    series_dfs = (
        read_series(store, kpi, width).select(lit(kpi.name).alias("kpi"), "*")
        for kpi, width in TIME_SERIES.items()
    )
    return cast_decimals_to_double(union_all(series_dfs))


TIME_SERIES_RETENTION_SQL = f"""
WITH {sql.HISTORY}, {sql.KPIS}, series(kpi, width, window_start, amount) AS (
    SELECT 'rps', 1, * FROM rps_kpi UNION ALL SELECT 'revenue', 60, * FROM revenue_kpi
    UNION ALL SELECT 'active_users', 300, * FROM active_users_kpi
), aged AS (
    SELECT kpi, width, amount::DECIMAL(38, 2) AS amount, epoch_us(window_start) AS t,
           window_start < (SELECT {sql.date_of("max(arrived)")} - 1 FROM e) AS is_old
    FROM series
)
SELECT kpi, make_timestamp(if(is_old, {sql.floor_to(sql.HOUR)}, t)) AS window_start,
       if(is_old, 3600, width) AS width_seconds, count(*) AS windows,
       sum(amount)::DOUBLE AS total, max(amount)::DOUBLE AS peak
FROM aged GROUP BY ALL"""
