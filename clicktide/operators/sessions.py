"""Session analytics. Duplicates and events with a null session ID or event time are ignored."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    first,
    inline,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
)

from clicktide.functions.measures import all_not_null, is_stage, zero_if_null
from clicktide.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    shift_timestamp,
    window_index,
    window_start,
)
from clicktide.schema import STAGES
from clicktide.workspace import materialize

PATH_SEPARATOR = ">"


def _filter_valid_session_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("session_id", "event_time"))


def _mean_seconds(elapsed_micros: Column) -> Column:
    return avg(elapsed_micros) / to_micros(SECOND)


def session_funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Compute session count, conversion rate and mean delay per stage of an ordered funnel.

    A session reaches a stage if it reached the previous stage, and its first event of this stage is
    no earlier than its first event of the previous stage.
    """
    times = [col(f"time_{step}") for step in range(len(stages))]
    sessions = (
        _filter_valid_session_events(events)
        .filter(col("interaction_type").isin(*stages))
        .groupBy("session_id")
        .agg(
            *(
                F.min(when(is_stage(stage), col("event_time"))).alias(f"time_{step}")
                for step, stage in enumerate(stages)
            )
        )
    )

    stage_metrics = []
    reached = times[0].isNotNull()
    rate = delay = lit(None).cast("double")
    for step, stage in enumerate(stages):
        if step:
            reached_prev = reached
            reached = reached & (times[step] >= times[step - 1])
            rate = try_divide(count_if(reached), count_if(reached_prev))
            delay = _mean_seconds(
                when(reached, micros_between(times[step - 1], times[step]))
            )
        stage_metrics.append(
            struct(
                lit(step + 1).alias("stage_no"),
                lit(stage).alias("stage"),
                count_if(reached).alias("sessions"),
                rate.alias("step_rate"),
                delay.alias("avg_delay_seconds"),
            )
        )
    return sessions.agg(array(*stage_metrics).alias("funnel")).select(inline("funnel"))


def session_paths(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Compute session count, share and mean duration for each distinct sequence of event types.

    Timestamp ties are broken by funnel order, followed by other types sorted by name. Each session
    is sorted in one-minute buckets across tasks, and only the resulting path segments are merged.
    """
    event_type = col("interaction_type")
    stage_no = nullif(array_position(lit(list(stages)), event_type), lit(0))
    step = struct(
        "event_time", coalesce(stage_no, lit(len(stages) + 1)), event_type.alias("text")
    )

    def build_path(parts: Column) -> Column:
        return array_join(sort_array(parts)["text"], PATH_SEPARATOR)

    segments = (
        _filter_valid_session_events(events)
        .filter(event_type.isNotNull())
        .groupBy("session_id", window_index("event_time", MINUTE).alias("minute"))
        .agg(
            build_path(collect_set(step)).alias("text"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    sessions = segments.groupBy("session_id").agg(
        build_path(collect_list(struct("minute", "text"))).alias("path"),
        micros_between(F.min("first"), F.max("last")).alias("duration"),
    )
    # Group by digest so that very long bot paths are never used as shuffle or sort keys.
    paths = materialize(
        sessions.groupBy(sha2("path", 256).alias("digest")).agg(
            first("path").alias("path"),
            count("*").alias("sessions"),
            _mean_seconds(col("duration")).alias("avg_seconds"),
        )
    )
    share = col("sessions") / paths.agg(F.sum("sessions")).scalar()
    return paths.select("path", "sessions", share.alias("share"), "avg_seconds")


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return peak concurrency and when it occurred, for each hour in which a session starts.

    Concurrency is measured at session starts. A session is open from its first to its last event,
    inclusive. A running sum over all starts and ends avoids a self-join. It is computed within each
    second, then across the seconds of each hour, and finally across hours. Group sizes are bounded
    regardless of traffic, since a second has at most a million distinct timestamps.
    """
    intervals = (
        _filter_valid_session_events(events)
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("opens"),
            shift_timestamp(F.max("event_time"), MICROSECOND).alias("closed"),
        )
    )
    deltas = (
        intervals.selectExpr(
            "stack(2, opens, 1, 1, closed, 0, -1) as (time, started, change)"
        )
        .groupBy("time")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .selectExpr("*", "if(started > 0, change, null) as peak", "time as peak_time")
    )
    hourly = _merge_periods(_merge_periods(deltas, SECOND), HOUR)
    # The unpartitioned window sees only one row per non-empty hour, regardless of session count.
    return (
        hourly.withColumn("peak", _peak_with_prior_changes(Window.partitionBy()))
        .filter(col("started") > 0)
        .select("time", "started", "peak", "peak_time")
        .toDF("hour_start", "sessions_started", "peak_open", "peak_time")
    )


def _peak_with_prior_changes(window: WindowSpec) -> Column:
    """Return a period's ``peak`` plus the cumulative ``change`` of prior periods in ``window``."""
    prior_periods = window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    return col("peak") + zero_if_null(F.sum("change").over(prior_periods))


def _merge_periods(periods: DataFrame, width: timedelta) -> DataFrame:
    """Roll up periods to a coarser ``width``. Each ``peak`` is relative to its period's start."""
    window = Window.partitionBy("start")
    bucketed = periods.withColumn("start", window_start("time", width))
    bucketed = bucketed.withColumn("peak", _peak_with_prior_changes(window))
    peak_time = when(col("peak") == F.max("peak").over(window), col("peak_time"))
    return (
        bucketed.withColumn("peak_time", peak_time)
        .groupBy(col("start").alias("time"))
        .agg(
            F.sum("started").alias("started"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min("peak_time").alias("peak_time"),
        )
    )
