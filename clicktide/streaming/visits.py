"""Sessionize each user's events into visits separated by an inactivity gap."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window
from pyspark.sql.streaming import StreamingQuery

from clicktide.functions.measures import all_not_null, is_purchase, purchase_revenue
from clicktide.functions.time import (
    MINUTE,
    timestamp_literal,
    to_interval_string,
    shift_timestamp,
)
from clicktide.operators.windows import (
    ALLOWED_LATENESS,
    EVENT_TIME_SHIFT,
    shifted_event_time,
)
from clicktide.sinks.results import MONEY_TYPE, Result, Sink
from clicktide.streaming.runner import UNLIMITED_LATENESS, StreamRunner

VISITS = Result(
    "visits",
    "user_id string, visit_start timestamp, visit_end timestamp, "
    f"events bigint, purchases bigint, revenue {MONEY_TYPE}",
)

_END_MARKERS = "visits_end"


def _end_of_stream_timestamp() -> Column:
    max_timestamp = timestamp_literal(datetime.max.replace(tzinfo=timezone.utc))
    return shift_timestamp(max_timestamp, 2 * EVENT_TIME_SHIFT + UNLIMITED_LATENESS)


def start_visits(
    runner: StreamRunner,
    events: DataFrame,
    sink: Sink,
    gap: timedelta = 30 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends each visit to ``sink`` once the watermark closes its window.

    An inactivity period of exactly ``gap`` does not end a visit. An event that bridges two open
    visits merges them.
    """
    runner.root.make_folder(_END_MARKERS)
    end_markers = runner.spark.readStream.schema("clock timestamp").parquet(
        runner.root / _END_MARKERS
    )
    valid_events = events.filter(all_not_null("user_id", "event_time"))
    shifted_events = valid_events.withColumn("clock", shifted_event_time())
    visits = (
        shifted_events.unionByName(end_markers, allowMissingColumns=True)
        .withWatermark("clock", to_interval_string(runner.lateness(lateness, "append")))
        .filter(col("clock") < _end_of_stream_timestamp())
        .groupBy("user_id", session_window("clock", to_interval_string(gap)))
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            count("*").alias("events"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
    )
    return runner.start_into(
        VISITS.name, visits.drop("session_window"), sink, mode="append"
    )


def signal_end_of_stream(runner: StreamRunner) -> None:
    """Write an end-of-stream marker so that the query closes all open visits.

    Call this after all events have been processed. It advances the watermark past every possible
    event time, so a query using the same checkpoint accepts no further events.
    """
    end_marker = runner.spark.range(1, numPartitions=1).select(
        _end_of_stream_timestamp().alias("clock")
    )
    end_marker.write.mode("append").parquet(runner.root / _END_MARKERS)
