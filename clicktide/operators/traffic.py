"""Traffic peaks, timelines, spikes and bot detection. Events with no event time are excluded."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_distinct,
    inline,
    lit,
    pmod,
    row_number,
    stack,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from clicktide.functions.measures import all_not_null, zero_if_null, purchase_revenue
from clicktide.functions.time import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
    window_index,
    window_start,
)
from clicktide.operators.kpis import item_window_counts
from clicktide.operators.skew import with_bounded_window_columns
from clicktide.operators.windows import group_by_window
from clicktide.workspace import materialize


def throughput_by_width(
    events: DataFrame, widths: Sequence[timedelta] = (SECOND, MINUTE, HOUR)
) -> DataFrame:
    """Return the non-empty window count and max, min and total events per item and window width.

    Each width must be a multiple of the previous one. Events are scanned once; each wider level is
    rolled up from the previous, smaller result, which also holds the narrower widths' statistics.
    """
    if any(wider % narrower for narrower, wider in zip(widths, widths[1:])):
        raise ValueError("each width must be a multiple of the one before")

    def build_rollup_aggs(num_levels: int) -> list[Column]:
        """Build aggregates that roll the first ``num_levels`` widths' statistics up one level."""
        aggs = [F.sum("events").alias("events")]
        for level in range(num_levels):
            is_last = level == num_levels - 1
            aggs += [
                F.sum(lit(1) if is_last else f"windows_{level}").alias(
                    f"windows_{level}"
                ),
                F.max("events" if is_last else f"max_{level}").alias(f"max_{level}"),
                F.min("events" if is_last else f"min_{level}").alias(f"min_{level}"),
            ]
        return aggs

    window_stats = item_window_counts(events, widths[0])
    for level, width in enumerate(widths[1:], start=1):
        wider = window_start("window_start", width).alias("window_start")
        window_stats = window_stats.groupBy("item_id", wider).agg(
            *build_rollup_aggs(level)
        )
    per_width = [
        struct(
            lit(width // SECOND).alias("width_seconds"),
            "item_id",
            col(f"windows_{level}").alias("windows"),
            col(f"max_{level}").alias("max_per_window"),
            col(f"min_{level}").alias("min_per_window"),
            col("events").alias("total_interactions"),
        )
        for level, width in enumerate(widths)
    ]
    item_stats = window_stats.groupBy("item_id").agg(*build_rollup_aggs(len(widths)))
    return item_stats.select(inline(array(*per_width)))


def daily_peaks(events: DataFrame) -> DataFrame:
    """Return each UTC day's peak second for a single item and for the whole site.

    Ties are broken by earliest second, then lowest item ID. The count and second are packed into
    one integer so the large aggregations are hash-based rather than sort-based. The item ID is then
    looked up using only the events in the peak seconds.
    """
    day = utc_date("window_start").alias("event_date")
    seconds_per_day = DAY // SECOND
    tiebreaker = (
        seconds_per_day - 1 - pmod(unix_seconds("window_start"), seconds_per_day)
    )

    def build_peak_aggs(name: str) -> list[Column]:
        packed_max = F.max(col(name) * seconds_per_day + tiebreaker)
        second = (
            (unix_date(day).cast("long") + 1) * seconds_per_day
            - 1
            - packed_max % seconds_per_day
        )
        count = call_function("div", packed_max, lit(seconds_per_day))
        return [
            count.alias(f"{name}_peak"),
            timestamp_seconds(second).alias(f"{name}_second"),
        ]

    item_event_count = when(all_not_null("item_id"), col("events"))
    peaks = materialize(
        item_window_counts(events, SECOND)
        .groupBy("window_start")
        .agg(F.max(item_event_count).alias("item"), F.sum("events").alias("site"))
        .groupBy(day)
        .agg(*build_peak_aggs("item"), *build_peak_aggs("site"))
    )
    # Safe to broadcast: one row per date, and there are fewer than four million possible dates.
    peak_seconds = broadcast(peaks.select("item_second"))
    item_counts = (
        events.filter(all_not_null("item_id"))
        .join(peak_seconds, window_start("event_time", SECOND) == col("item_second"))
        .groupBy("item_second", "item_id")
        .agg(F.count("*").alias("item_peak"))
    )
    rank_window = Window.partitionBy("event_date").orderBy("item_id")
    return (
        peaks.join(item_counts, ["item_second", "item_peak"], "left")
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(
            "event_date",
            "item_peak",
            "item_id",
            "item_second",
            "site_peak",
            "site_second",
        )
    )


def minute_timeline(
    events: DataFrame, now: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return event count, peak rate and revenue per minute, through the minute of ``now``."""
    end = now - (now - EPOCH) % MINUTE + MINUTE
    start = end - lookback
    event_time = col("event_time")
    per_second = group_by_window(
        events.filter(
            (event_time >= timestamp_literal(start))
            & (event_time < timestamp_literal(end))
        ),
        SECOND,
    ).agg(F.count("*").alias("events"), purchase_revenue().alias("revenue"))
    minute_spine = events.sparkSession.range(
        to_micros(start - EPOCH),
        to_micros(end - EPOCH),
        to_micros(MINUTE),
        numPartitions=1,
    ).select(timestamp_micros("id").alias("window_start"))
    per_minute = (
        per_second.unionByName(minute_spine, allowMissingColumns=True)
        .groupBy(window_start("window_start", MINUTE).alias("window_start"))
        .agg(
            zero_if_null(F.sum("events")).alias("events"),
            zero_if_null(F.max("events")).alias("peak_rps"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
    # An unpartitioned window is safe: one row per lookback minute, regardless of event volume.
    running_window = Window.orderBy("window_start")
    return per_minute.withColumn(
        "running_revenue", F.sum("revenue").over(running_window)
    )


def traffic_spikes(
    events: DataFrame, min_events: int = 5, factor: int = 10
) -> DataFrame:
    """Detect per-minute traffic spikes for each item.

    A spike has at least ``min_events`` events and at least ``factor`` times the item's per-minute
    mean over the previous hour.
    """
    minutes_per_hour = HOUR // MINUTE

    def sum_previous_hour(item_window: WindowSpec) -> dict[str, Column]:
        ordered_window = item_window.orderBy(window_index("window_start", MINUTE))
        hour_window = ordered_window.rangeBetween(-minutes_per_hour, -1)
        return {"previous_hour": zero_if_null(F.sum("events").over(hour_window))}

    per_minute = group_by_window(
        events.filter(all_not_null("item_id")), MINUTE, "item_id"
    ).agg(F.count("*").alias("events"), count_distinct("user_id").alias("users"))
    count = col("events")
    return (
        with_bounded_window_columns(
            per_minute, "item_id", "window_start", sum_previous_hour, DAY, before=HOUR
        )
        .filter(count >= min_events)
        .filter(minutes_per_hour * count >= factor * col("previous_hour"))
        .select("item_id", "window_start", "events", "previous_hour", "users")
    )


def user_burst_rates(events: DataFrame, bot_threshold: int = 20) -> DataFrame:
    """Return each user's peak 60-second event count and whether it reaches ``bot_threshold``.

    The count for the window starting at an event is the sum of 60 one-second buckets starting with
    the event's own, minus earlier events in that bucket, plus events before the same offset in the
    bucket one minute later. This limits each event-level window partition to one second of a
    user's events.
    """

    def sum_whole_seconds(user_window: WindowSpec) -> dict[str, Column]:
        minute_window = user_window.orderBy(unix_seconds("second")).rangeBetween(
            0, MINUTE // SECOND - 1
        )
        return {"whole_seconds": F.sum("count").over(minute_window)}

    second, count = col("second"), col("count")
    per_timestamp = (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", "event_time")
        .count()
        .withColumn("second", window_start("event_time", SECOND))
    )
    per_second = per_timestamp.groupBy("user_id", "second").agg(
        F.sum(count).alias("count")
    )
    rolling_counts = with_bounded_window_columns(
        per_second, "user_id", "second", sum_whole_seconds, HOUR, after=MINUTE
    )
    signed_counts = stack(
        lit(2), second, count, shift_timestamp(second, -MINUTE), -count
    )
    offset = micros_between(second, "event_time").alias("offset")
    boundary_counts = per_timestamp.select(
        "user_id", "event_time", offset, signed_counts.alias("second", "events")
    )
    same_second = Window.partitionBy("user_id", "second").orderBy("offset")
    correction = F.sum("events").over(
        same_second.rangeBetween(Window.unboundedPreceding, -1)
    )
    bursts = (
        boundary_counts.join(rolling_counts, ["user_id", "second"])
        .withColumn("burst", col("whole_seconds") - zero_if_null(correction))
        .filter("events > 0")
    )
    user_peaks = bursts.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.max("burst").alias("peak_60s"),
        F.min(struct(-col("burst"), "event_time"))["event_time"].alias("peak_start"),
    )
    return user_peaks.withColumn("is_robot", col("peak_60s") >= bot_threshold)
