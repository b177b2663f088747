"""Exact active user counts per window, written once when the window closes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from clicktide.operators.kpis import ACTIVE_USERS_WINDOW
from clicktide.operators.windows import ALLOWED_LATENESS, group_by_window
from clicktide.sinks.results import Result, Sink
from clicktide.streaming.runner import StreamRunner

CLOSED_WINDOWS = Result(
    "closed_windows", "window_start timestamp, events bigint, active_users bigint"
)


def start_closed_windows(
    runner: StreamRunner,
    events: DataFrame,
    sink: Sink,
    window_duration: timedelta = ACTIVE_USERS_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append a window's event and distinct user counts to ``sink`` once the watermark closes it.

    State is one small row per open window and user, distributed across all tasks, rather than one
    set of users per window. A second aggregation counts those rows as they are emitted.
    """
    lateness = runner.lateness(lateness, "append")
    user_counts = group_by_window(
        events, window_duration, "user_id", lateness=lateness
    ).count()
    closed_df = user_counts.groupBy("window", "window_start").agg(
        F.sum("count").alias("events"), count("user_id").alias("active_users")
    )
    return runner.start_into(
        CLOSED_WINDOWS.name, closed_df.drop("window"), sink, mode="append"
    )
