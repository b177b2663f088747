"""Data quality operators: deduplication, defect counts and topic health."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    octet_length,
)

from clicktide.functions.measures import all_not_null, nulls_last_sort_key, zero_if_null
from clicktide.functions.time import SECOND, shift_timestamp, utc_date, window_index
from clicktide.operators.windows import ALLOWED_LATENESS
from clicktide.schema import EVENT_SCHEMA, EVENT_KEY_COLUMNS, STAGES

# Sort order for duplicates of an event; the first row is kept.
_DEDUP_ORDER_COLUMNS = (
    "arrived_at",
    "event_time",
    "price_usd",
    "user_id",
    "item_id",
    "category",
    "interaction_type",
)

# Gap detection groups offsets into buckets of 65,536.
_OFFSET_BUCKET_BITS = 16


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep the first delivery of each event, with its delivery count in ``copies``.

    The deduplication key is ``session_id`` and ``event_id``. Rows with a null in either are all kept.
    """
    columns = [*EVENT_SCHEMA.names, "arrived_at"]
    has_key = all_not_null(*EVENT_KEY_COLUMNS)
    deduplicated = (
        events.filter(has_key)
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            F.min(nulls_last_sort_key(*_DEDUP_ORDER_COLUMNS)).alias("first"),
            count("*").alias("copies"),
        )
        .select(*EVENT_KEY_COLUMNS, "first.*", "copies")
    )
    null_key_rows = events.filter(~has_key).withColumn("copies", lit(1))
    return deduplicated.select(*columns, "copies").union(
        null_key_rows.select(*columns, "copies")
    )


def defects_per_day(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count events and each defect type per UTC arrival day. An event can have several defects."""
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    event_time = col("event_time")
    price = col("price_usd")
    event_type = col("interaction_type")
    id_cols = ("event_id", "session_id", "user_id", "item_id")
    defect_checks = {
        "missing_ids": least(*(zero_if_null(octet_length(name)) for name in id_cols))
        == 0,
        "unknown_type": event_type.isNull() | ~event_type.isin(*STAGES),
        "bad_price": price.isNull() | (price <= 0),
        "untimed": event_time.isNull(),
        "delayed": event_time < shift_timestamp("arrived_at", -lateness),
        "ahead": event_time > col("arrived_at"),
    }
    has_key = all_not_null(*EVENT_KEY_COLUMNS)
    daily_counts = events.groupBy(arrival_date).agg(
        count("*").alias("events"),
        *(count_if(condition).alias(name) for name, condition in defect_checks.items()),
        count_if(has_key).alias("identified"),
    )
    first_deliveries = (
        events.filter(has_key)
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy(arrival_date)
        .agg(count("*").alias("firsts"))
    )
    redelivered = (col("identified") - zero_if_null("firsts")).alias("redelivered")
    profile = daily_counts.join(first_deliveries, "arrival_date", "left")
    return profile.select("arrival_date", "events", *defect_checks, redelivered)


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge offset ranges by ``keys``, counting gaps both within and between the ranges."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap_size = col("missing")
    return (
        ranges.withColumn("missing", col("first_offset") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + count_if(gap_size > 0)).alias("gaps"),
            greatest(F.max("longest_gap"), F.max(gap_size)).alias("longest_gap"),
        )
    )


def topic_health(messages: DataFrame) -> DataFrame:
    """Report message share, offset gaps and peak input throughput per broker partition.

    Gaps are detected within small offset buckets and then between buckets, so no task has to sort
    a whole partition.
    """
    offsets = messages.selectExpr(
        "partition_no",
        f"shiftright(msg_offset, {_OFFSET_BUCKET_BITS}) as stretch",
        "msg_offset as first_offset",
        "msg_offset as last_offset",
        "0L as gaps",
        "0L as longest_gap",
    )
    buckets = _merge_offset_ranges(offsets, "partition_no", "stretch")
    throughput = (
        messages.groupBy("partition_no", window_index("arrived_at", SECOND))
        .agg(
            count("*").alias("messages"),
            zero_if_null(F.sum(octet_length("payload"))).alias("bytes"),
        )
        .groupBy("partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("bytes").alias("peak_bytes_per_sec"),
        )
    )
    # The unpartitioned window sees only one row per broker partition.
    share = col("messages") / F.sum("messages").over(Window.partitionBy())
    return throughput.join(
        _merge_offset_ranges(buckets, "partition_no"), "partition_no"
    ).select(
        "partition_no",
        "messages",
        share.alias("share"),
        "first_offset",
        "last_offset",
        "gaps",
        "longest_gap",
        "payload_bytes",
        "peak_bytes_per_sec",
    )
