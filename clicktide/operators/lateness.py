"""Late data analysis: arrival delays and events dropped by streaming watermarks."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from clicktide.functions.measures import all_not_null, is_purchase
from clicktide.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    seconds_between,
    shift_timestamp,
    utc_date,
    window_index,
    window_start,
)
from clicktide.operators import kpis
from clicktide.operators.skew import join_dimension
from clicktide.operators.windows import ALLOWED_LATENESS
from clicktide.workspace import materialize

REPORTED_WIDTHS = {"1s": SECOND, "1m": MINUTE, "5m": 5 * MINUTE}
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_MILLISECOND = timedelta(milliseconds=1)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def with_watermark(
    events: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    moved_by: Column | None = None,
) -> DataFrame:
    """Add the ``watermark`` Spark would apply to each row, using ``batch_no`` as the micro-batch.

    Spark drops late rows using the previous batch's watermark, which is derived from the batches
    before it, so the first two batches have none. Watermarks have millisecond precision. If
    ``moved_by`` is given, only matching rows advance the watermark, but a batch with no matching
    rows still counts in the batch sequence.
    """
    # The unpartitioned window sees only one row per batch.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -2
    )
    watermark = window_start(
        shift_timestamp(F.max("newest").over(prior_batches), -lateness), _MILLISECOND
    )
    event_time = (
        F.col("event_time") if moved_by is None else when(moved_by, F.col("event_time"))
    )
    batches = events.groupBy("batch_no").agg(F.max(event_time).alias("newest"))
    watermarks = materialize(batches.select("batch_no", watermark.alias("watermark")))
    return join_dimension(events, watermarks, ["batch_no"])


def is_late(width: timedelta) -> Column:
    """Check if the row's window ends at or before its ``watermark``; false if either is null."""
    window_end = shift_timestamp(window_start("event_time", width), width)
    return coalesce(window_end <= F.col("watermark"), lit(False))


def dropped_per_batch(
    events: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    widths: Mapping[str, timedelta] = REPORTED_WIDTHS,
) -> DataFrame:
    """Report each batch's watermark and the number of late events dropped per window width."""
    late_conditions = {
        f"dropped_{label}": is_late(width) for label, width in widths.items()
    }
    batches = with_watermark(events, lateness).groupBy("batch_no", "watermark")
    report = batches.agg(
        count("*").alias("events"),
        count_if(F.col("event_time").isNull()).alias("untimed"),
        *(
            count_if(condition).alias(name)
            for name, condition in late_conditions.items()
        ),
    )
    return report.select("batch_no", "events", "untimed", "watermark", *late_conditions)


def find_watermark_poisoning_events(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find future-dated messages that set a watermark, and count the on-time events lost to each.

    ``events`` holds decoded messages, and each second with arrivals is treated as a batch. A
    batch's watermark is set by the message with the latest event time from two or more batches
    earlier. An event is on time if its event time is within ``lateness`` of its arrival time, and
    future-dated if it is further ahead than that.

    The input is scanned once and aggregated to at most a few rows per second of arrival.
    """
    lead = seconds_between("arrived_at", "event_time")
    threshold = lateness.total_seconds()
    arrival_order = (
        unix_micros("arrived_at"),
        F.col("partition_no"),
        F.col("msg_offset"),
    )
    id_cols = ["partition_no", "msg_offset", "session_id", "event_id"]
    tiebreakers = (
        bitwise_not(col).alias(f"tie{n}") for n, col in enumerate(arrival_order)
    )
    message = struct("event_time", *tiebreakers, *id_cols, lead.alias("lead_seconds"))
    candidate = when(all_not_null("event_time"), message)
    on_time_second = when(F.abs(lead) <= threshold, window_start("event_time", SECOND))
    batch = window_start("arrived_at", SECOND).alias("batch")
    per_second = materialize(
        events.groupBy(batch, on_time_second.alias("at"))
        .agg(
            count("*").alias("events"),
            count("item_id").alias("items"),
            count_if(is_purchase()).alias("purchases"),
            F.max(candidate).alias("any_setter"),
            F.max(when(is_purchase(), candidate)).alias("purchase_setter"),
        )
        .withColumnRenamed("at", "event_time")
    )
    setter_cols = ["any_setter", "purchase_setter"]
    batches = per_second.groupBy("batch").agg(
        *(F.max(name).alias(name) for name in setter_cols)
    )
    watermark_setters = _max_over_prior_batches(
        _max_over_prior_batches(batches, setter_cols), setter_cols
    )

    def build_loss_struct(
        kpi: str, width: timedelta, setter_col: str, count_col: str
    ) -> Column:
        window_end = shift_timestamp(window_start("event_time", width), width)
        is_dropped = window_end <= shift_timestamp(
            F.col(setter_col)["event_time"], -lateness
        )
        num_dropped = when(is_dropped, F.col(count_col)).otherwise(0)
        return struct(
            lit(kpi).alias("kpi"),
            F.col(setter_col).alias("setter"),
            num_dropped.alias("lost"),
        )

    kpi_losses = array(
        build_loss_struct("rps", kpis.EVENT_RATE_WINDOW, "any_setter", "events"),
        build_loss_struct("item", kpis.ITEM_WINDOW, "any_setter", "items"),
        build_loss_struct(
            "active_users", kpis.ACTIVE_USERS_WINDOW, "any_setter", "events"
        ),
        build_loss_struct(
            "revenue", kpis.REVENUE_WINDOW, "purchase_setter", "purchases"
        ),
    )
    setter_fields = [
        F.col("setter")[n].alias(n) for n in (*id_cols, "event_time", "lead_seconds")
    ]
    return (
        per_second.drop(*setter_cols)
        .join(watermark_setters, "batch")
        .select("batch", inline(kpi_losses))
        .filter(F.col("setter.lead_seconds") > threshold)
        .groupBy("kpi", *setter_fields)
        .agg(
            count_distinct("batch").alias("batches"), F.sum("lost").alias("events_lost")
        )
    )


def _max_over_prior_batches(batches: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` with their running max over all prior batches, partitioning by day."""
    with_day = batches.withColumn("day", window_index("batch", DAY))
    prior_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = (
        Window.partitionBy("day")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_max = with_day.groupBy("day").agg(
        *(F.max(name).alias(name) for name in columns)
    )
    day_max = day_max.select(
        "day", *(F.max(c).over(prior_days).alias(f"{c}_by_then") for c in columns)
    )
    running_max = (
        greatest(F.max(c).over(same_day), f"{c}_by_then").alias(c) for c in columns
    )
    return with_day.join(day_max, "day").select("batch", *running_max)


def arrival_delays(events: DataFrame) -> DataFrame:
    """Report approximate delay quantiles and the share arriving within 60s, per UTC arrival day."""
    delay = seconds_between("event_time", "arrived_at")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(all_not_null("event_time"))
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("events"),
            (count_if(delay <= 60) / count("*")).alias("within_60s"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )
