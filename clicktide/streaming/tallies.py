"""Running totals for several KPIs, computed in a single streaming aggregation.

Each event becomes one *increment* per KPI, tagged with the KPI name, and one aggregation sums them
into *running aggregates*. The topic is thus read and parsed once for all KPIs, and each batch plans
and commits one query. Increments can also be pre-aggregated to seed the totals from history.
"""

from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, inline, lit, struct, when

from clicktide.functions.measures import (
    all_not_null,
    conversion_ratios,
    is_purchase,
    sketch_key,
)
from clicktide.functions.time import (
    EPOCH,
    MICROSECOND,
    timestamp_literal,
    shift_timestamp,
    window_start,
)
from clicktide.operators.kpis import approx_distinct_users
from clicktide.schema import PRICE_TYPE, STAGES
from clicktide.sinks.results import (
    ACTIVE_USERS,
    AVERAGE,
    CATEGORY,
    EVENT_RATE,
    FUNNEL,
    ITEM,
    MONEY_TYPE,
    REVENUE,
    USER,
    Result,
)
from clicktide.streaming.novelty import is_new_group, with_batch_time

# KPI tag for a second aggregate per item window, which counts only the current batch.
ITEM_IN_BATCH = "item_in_batch"

_GROUP_KEYS = ["kpi", "key", "window_start", "closes_at"]
_FIELD_TYPES = {
    "key": "string",
    "window_start": "timestamp",
    "closes_at": "timestamp",
    "stage": "string",
    "user": "long",
    "revenue": PRICE_TYPE,
}

# Aggregate columns selected for each result. ITEM and AVERAGE need more than a projection.
_COLUMNS_BY_RESULT = {
    USER: ["key", "events"],
    FUNNEL: ["key", *STAGES],
    ACTIVE_USERS: ["window_start", "users"],
    REVENUE: ["window_start", "revenue"],
    CATEGORY: ["key", "events", "revenue"],
    EVENT_RATE: ["window_start", "events"],
}


def build_increments(
    events: DataFrame,
    results: Collection[Result],
    window_durations: Mapping[Result, timedelta],
) -> DataFrame:
    """Return each event's increments to ``results``; windowed results use ``window_durations``."""
    item = col("item_id")
    price = col("price_usd")
    all_events = lit(True)
    # Per KPI: the event filter and the fields that matching events contribute.
    rules = {
        ITEM: (item.isNotNull(), {"key": item}),
        USER: (all_events, {"key": col("user_id")}),
        AVERAGE: (all_events, {}),
        FUNNEL: (item.isNotNull(), {"key": item, "stage": col("interaction_type")}),
        ACTIVE_USERS: (all_events, {"user": sketch_key("user_id")}),
        REVENUE: (is_purchase(), {"revenue": price}),
        CATEGORY: (is_purchase(), {"key": col("category"), "revenue": price}),
        EVENT_RATE: (all_events, {}),
    }
    null_fields = {
        name: lit(None).cast(data_type) for name, data_type in _FIELD_TYPES.items()
    }

    def build_increment_struct(result: Result) -> Column:
        condition, kpi_fields = rules[result]
        fields = null_fields | kpi_fields
        if duration := window_durations.get(result):
            condition &= all_not_null("event_time")
            start = window_start("event_time", duration)
            # Spark's initial watermark is the epoch, which must not close pre-epoch windows.
            end = greatest(
                shift_timestamp(start, duration), timestamp_literal(EPOCH + MICROSECOND)
            )
            fields |= {"window_start": start, "closes_at": end}
        fields["kpi"] = when(condition, result.name)
        return struct(*(value.alias(name) for name, value in fields.items()))

    required_results = [
        r for r in rules if r in results or (r == USER and AVERAGE in results)
    ]
    increments = events.select(
        inline(array(*map(build_increment_struct, required_results)))
    ).filter("kpi is not null")
    return increments.selectExpr(
        *_GROUP_KEYS, "stage", "user", "1L as events", f"cast(revenue as {MONEY_TYPE})"
    )


def pre_aggregate_increments(increments: DataFrame) -> DataFrame:
    """Combine ``increments`` into fewer rows that produce the same running aggregates."""
    sums = [F.sum(name).alias(name) for name in ("events", "revenue")]
    return increments.groupBy(*_GROUP_KEYS, "stage", "user").agg(*sums)


def build_running_aggregates(
    increments: DataFrame, results: Collection[Result]
) -> DataFrame:
    """Build the update-mode aggregation over a stream of ``increments``."""
    increments = with_batch_time(increments)
    group_keys = list(_GROUP_KEYS)
    measures = [F.sum("events").alias("events")]
    if ITEM in results:
        explode_expr = f"explode(if(kpi = '{ITEM.name}', array(kpi, '{ITEM_IN_BATCH}'), array(kpi)))"
        increments = increments.withColumn("kpi", expr(explode_expr))
        group_keys.append(
            expr(f"if(kpi = '{ITEM_IN_BATCH}', batch_time, null) as batch")
        )
    if AVERAGE in results:
        measures.append(is_new_group().alias("is_new"))
    if FUNNEL in results:
        measures += [
            expr(f"sum(if(stage = '{s}', events, 0)) as `{s}`") for s in STAGES
        ]
    if ACTIVE_USERS in results:
        measures.append(approx_distinct_users(col("user")).alias("users"))
    if REVENUE in results or CATEGORY in results:
        measures.append(F.sum("revenue").alias("revenue"))
    return increments.groupBy(*group_keys).agg(*measures).drop("closes_at", "batch")


def build_result_predicate(result: Result) -> str:
    """Return a SQL predicate that selects the aggregate rows for ``result``."""
    return f"kpi = '{result.name}' and (key is not null or window_start is not null)"


def select_result_rows(aggregates: DataFrame, result: Result) -> DataFrame:
    column_pairs = zip(_COLUMNS_BY_RESULT[result], result.schema.names)
    df = aggregates.filter(build_result_predicate(result)).selectExpr(
        *(f"`{name}` as `{alias}`" for name, alias in column_pairs)
    )
    return df.withColumns(conversion_ratios()) if result == FUNNEL else df
