"""Event-time windowing for both batch and streaming DataFrames."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    greatest,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from clicktide.functions.time import (
    DAY,
    EPOCH,
    SECOND,
    timestamp_literal,
    to_interval_string,
    micros_between,
    shift_timestamp,
    window_start,
)

ALLOWED_LATENESS = 60 * SECOND

# Spark's watermark starts at the epoch, so a pre-1970 event would be late even in the first batch.
# Streams therefore watermark on a clamped or shifted event time (below), while still counting the
# event in its original window.
EVENT_TIME_SHIFT = 730_485 * DAY


def _clamped_event_time() -> Column:
    """Clamp pre-1970 event times to the epoch. Progress reports still show the true watermark."""
    return greatest("event_time", timestamp_literal(EPOCH))


def shifted_event_time(step: timedelta = DAY) -> Column:
    """Shift event time about 2,000 years ahead, in whole steps, for sliding or session windows."""
    return shift_timestamp("event_time", EVENT_TIME_SHIFT // step * step)


def group_by_window(
    events: DataFrame,
    width: timedelta,
    *keys: str,
    slide: timedelta | None = None,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> GroupedData:
    """Group events with a non-null event time by ``window_start`` and ``keys``.

    Windows are epoch-aligned, start-inclusive and end-exclusive. They are tumbling unless ``slide``
    is given. In batch mode, no events are dropped as late. Streams are also grouped by ``window``,
    with a watermark ``lateness`` behind the latest event. Once the watermark passes a window, Spark
    evicts its state and drops late events for it. If ``lateness`` is None, windows never close.
    """
    valid_events = events.filter(col("event_time").isNotNull())
    if slide is None and not events.isStreaming:
        return valid_events.groupBy(
            window_start("event_time", width).alias("window_start"), *keys
        )

    step = slide or width
    adjusted = valid_events.withColumn(
        "_clock", shifted_event_time(slide) if slide else _clamped_event_time()
    )
    shift_micros = micros_between(
        window_start("event_time", step), window_start("_clock", step)
    )
    if lateness is not None:
        adjusted = adjusted.withWatermark("_clock", to_interval_string(lateness))
    return (
        adjusted.withColumn(
            "window",
            window("_clock", to_interval_string(width), to_interval_string(step)),
        )
        .withColumn(
            "window_start", timestamp_micros(unix_micros("window.start") - shift_micros)
        )
        .groupBy("window", "window_start", *keys)
    )


def nullify_future_event_times(
    events: DataFrame, max_clock_skew: timedelta
) -> DataFrame:
    """Set ``event_time`` to null where it is more than ``max_clock_skew`` after the arrival time.

    A single future-dated event would advance the watermark, making all valid events late until real
    time caught up. Events with a null event time still count in non-windowed aggregations.
    """
    is_valid = col("event_time") <= shift_timestamp("arrived_at", max_clock_skew)
    return events.withColumn("event_time", when(is_valid, col("event_time")))


def filter_time_range(
    df: DataFrame, time_col: str, now: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return rows with ``time_col`` between ``now - lookback`` and ``now``, inclusive."""
    return df.filter(
        col(time_col).between(timestamp_literal(now - lookback), timestamp_literal(now))
    )
