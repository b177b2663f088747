"""Time series retention: downsample old windows to hourly summaries to slow storage growth.

Each series has a summary table whose writes are tagged with their cutoff date. ``read_series`` uses
that tag as the boundary between summaries and raw windows, so readers switch over atomically when a
write commits, and the series stays complete if the job is interrupted.
"""

import logging
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clicktide.functions.time import HOUR, SECOND, timestamp_literal, window_start
from clicktide.maintenance.reconcile import ReconciliationError
from clicktide.operators import kpis
from clicktide.sinks.results import (
    ACTIVE_USERS,
    EVENT_RATE,
    MONEY_TYPE,
    REVENUE,
    Result,
)
from clicktide.sinks.store import ResultStore, ResultTable
from clicktide.workspace import cached

log = logging.getLogger(__name__)

# Default window duration for each time series.
TIME_SERIES = {
    EVENT_RATE: kpis.EVENT_RATE_WINDOW,
    REVENUE: kpis.REVENUE_WINDOW,
    ACTIVE_USERS: kpis.ACTIVE_USERS_WINDOW,
}

_CUTOFF_TAG = "before."
_SUMMARY_SCHEMA = (
    f"window_start timestamp, windows bigint, total {MONEY_TYPE}, peak {MONEY_TYPE}"
)
_SUMMARY_AGGREGATES = (
    "sum(windows) as windows",
    "sum(total) as total",
    "max(peak) as peak",
)


def summarize_before(store: ResultStore, series: Result, cutoff: date) -> None:
    """Roll up the windows of ``series`` before the UTC date ``cutoff`` into one row per hour.

    Later dates are neither read nor written. Summaries are immutable: they are unaffected by reruns
    with the same or an earlier cutoff, or by windows stored later for a summarized hour. Obsolete
    date partitions written by an earlier run are not deleted, only logged as safe to delete.
    """
    summary_table = _get_summary_table(store, series)
    last_cutoff = _get_cutoff_date(summary_table)
    if last_cutoff is None or last_cutoff < cutoff:
        expired_df = _read_windows(store, series, since=last_cutoff, until=cutoff)
        hour_start = window_start("window_start", HOUR).alias("window_start")
        with cached(
            expired_df.groupBy(hour_start).agg(*map(expr, _SUMMARY_AGGREGATES))
        ) as hourly_df:
            expected, actual = (
                expired_df.selectExpr(*_SUMMARY_AGGREGATES)
                .union(hourly_df.selectExpr(*_SUMMARY_AGGREGATES))
                .collect()
            )
            if expected != actual:
                raise ReconciliationError(
                    f"{series.name} would hold {actual} instead of {expected}"
                )
            summary_table.replace(
                summary_table.read().union(hourly_df), f"{_CUTOFF_TAG}{cutoff}"
            )
    for path in store.table(series).remove_dates_before(cutoff):
        log.info("%s is summarised and may be deleted", path)


def read_series(
    store: ResultStore, series: Result, window_duration: timedelta
) -> DataFrame:
    """Return hourly summaries and remaining raw windows; ``windows`` counts each row's source windows."""
    summary_table = _get_summary_table(store, series)
    last_cutoff, hourly_df = _get_cutoff_date(summary_table), summary_table.read()
    # Filter to the cutoff so a concurrent commit cannot return both a summary and its raw windows.
    hourly_df = hourly_df.filter(
        col("window_start") < timestamp_literal(_utc_midnight(last_cutoff or date.min))
    )
    raw_df = _read_windows(store, series, since=last_cutoff)
    dfs = (
        df.select(
            "window_start",
            lit(duration // SECOND).alias("width_seconds"),
            *df.columns[1:],
        )
        for df, duration in ((hourly_df, HOUR), (raw_df, window_duration))
    )
    return DataFrame.union(*dfs)


def _get_summary_table(store: ResultStore, series: Result) -> ResultTable:
    return store.table(
        Result(f"hourly_{series.name}", _SUMMARY_SCHEMA, ("window_start",))
    )


def _get_cutoff_date(summary_table: ResultTable) -> date | None:
    tags = [tag for tag in summary_table.tags() if tag.startswith(_CUTOFF_TAG)]
    return date.fromisoformat(max(tags).removeprefix(_CUTOFF_TAG)) if tags else None


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def _read_windows(
    store: ResultStore, series: Result, since: date | None, until: date | None = None
) -> DataFrame:
    value_expr = f"cast({series.values[0]} as {MONEY_TYPE})"
    return store.read(series, since, until).selectExpr(
        "window_start",
        "1L as windows",
        f"{value_expr} as total",
        f"{value_expr} as peak",
    )
