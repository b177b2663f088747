"""Forecast hourly traffic from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    median,
    pmod,
    timestamp_micros,
    try_divide,
    when,
)

from clicktide.functions.measures import zero_if_null
from clicktide.functions.time import (
    DAY,
    EPOCH,
    HOUR,
    WEEK,
    timestamp_literal,
    to_micros,
    window_index,
)
from clicktide.operators.kpis import event_rate


def hourly_counts(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count events per hour in ``[start, end)``, filling gaps with 0. ``start`` must be hour-aligned."""
    event_time = col("event_time")
    counts_df = event_rate(
        events.filter(
            (event_time >= timestamp_literal(start))
            & (event_time < timestamp_literal(end))
        ),
        HOUR,
    )
    time_spine_df = events.sparkSession.range(
        to_micros(start - EPOCH),
        to_micros(end - EPOCH),
        to_micros(HOUR),
        numPartitions=1,
    ).select(timestamp_micros("id").alias("window_start"))
    return time_spine_df.join(counts_df, "window_start", "left").select(
        col("window_start").alias("hour_start"), zero_if_null("rps").alias("events")
    )


def forecast_week(
    events: DataFrame, cutoff: datetime, training_weeks: int = 3
) -> DataFrame:
    """Return actual and forecast hourly event counts for the week starting at ``cutoff``.

    The forecast is the day-of-week mean times an hour-of-day factor, both fitted only on the weeks
    before ``cutoff``. The factor is a median across days, so it is robust to outliers such as a
    flash sale.
    """
    hourly_df = hourly_counts(events, cutoff - training_weeks * WEEK, cutoff + WEEK)
    is_training = col("hour_start") < timestamp_literal(cutoff)
    training_count = when(is_training, col("events"))
    day_of_week_window = Window.partitionBy(
        pmod(window_index("hour_start", DAY), WEEK // DAY)
    )
    hour_of_day_window = Window.partitionBy(
        pmod(window_index("hour_start", HOUR), DAY // HOUR)
    )
    return (
        hourly_df.withColumn("level", avg(training_count).over(day_of_week_window))
        .withColumn(
            "factor",
            median(try_divide(training_count, "level")).over(hour_of_day_window),
        )
        .filter(~is_training)
        .select(
            "hour_start",
            "events",
            (col("level") * zero_if_null("factor")).alias("forecast"),
        )
    )
