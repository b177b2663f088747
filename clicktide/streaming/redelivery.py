"""Deduplicate redelivered events in a stream of decoded messages."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from clicktide.functions.measures import all_not_null
from clicktide.functions.time import (
    MICROSECOND,
    timestamp_literal,
    to_micros,
    micros_between,
    window_index,
)
from clicktide.operators.frames import latest
from clicktide.schema import ARRIVAL_ORDER, EVENT_KEY_COLUMNS
from clicktide.sinks.results import Result
from clicktide.streaming.novelty import is_new_group, with_batch_time
from clicktide.streaming.relay import Relay
from clicktide.streaming.runner import MicroBatch, StreamRunner
from clicktide.workspace import cached

RECENT_ARRIVALS = Result(
    "recent_copies", "session_id string, event_id string, arrived_at timestamp"
)


def _dedup_key() -> Column:
    """Build the deduplication key. A message missing either id is always treated as unique."""
    is_missing_key = ~all_not_null(*EVENT_KEY_COLUMNS)
    position = when(is_missing_key, struct("partition_no", "msg_offset"))
    return struct(*EVENT_KEY_COLUMNS, position.alias("position"))


def deduplicate_redeliveries(
    events: DataFrame, prev_arrivals: DataFrame, dedup_window: timedelta
) -> DataFrame:
    """Drop events whose previous delivery, dropped or not, arrived within ``dedup_window``.

    ``prev_arrivals`` holds each key's last arrival prior to ``events``. Arrival times are bucketed
    by ``dedup_window``: only an event's first delivery in a bucket can be kept, and that depends
    only on the previous bucket. This needs a single aggregation, so an event that is redelivered
    many times does not become a hot key.
    """
    payload_columns = [
        name
        for name in events.columns
        if name not in (*EVENT_KEY_COLUMNS, *ARRIVAL_ORDER)
    ]
    has_key = all_not_null(*EVENT_KEY_COLUMNS)
    bucket = window_index("arrived_at", dedup_window + MICROSECOND)
    record = struct(*ARRIVAL_ORDER, *payload_columns)
    arrival = col("arrived_at")
    null = lit(None)

    def expand_to_buckets(df: DataFrame, *current_bucket_values: Column) -> DataFrame:
        stacked = stack(
            lit(2), bucket, *current_bucket_values, bucket + 1, null, arrival
        )
        return df.select(*EVENT_KEY_COLUMNS, stacked.alias("stretch", "copy", "before"))

    gap = micros_between("before", "copy.arrived_at")
    deduplicated = (
        expand_to_buckets(events.filter(has_key), record, null)
        .union(expand_to_buckets(prev_arrivals, null, arrival))
        .groupBy(*EVENT_KEY_COLUMNS, "stretch")
        .agg(F.min("copy").alias("copy"), F.max("before").alias("before"))
        .filter(
            col("copy").isNotNull() & (gap.isNull() | (gap > to_micros(dedup_window)))
        )
    )
    return events.filter(~has_key).unionByName(
        deduplicated.select(*EVENT_KEY_COLUMNS, "copy.*")
    )


def start_deduplication(
    runner: StreamRunner,
    events: DataFrame,
    dedup_window: timedelta,
    columns: Sequence[str],
    consumers: Collection[str],
) -> DataFrame:
    """Start a query that applies ``deduplicate_redeliveries`` and return the deduplicated stream.

    Spark's built-in deduplication keeps an arbitrary duplicate and may evict it early or late, so
    the result would depend on batch boundaries. Here each event's last arrival stays in a state
    table until it is ``dedup_window`` behind the latest one. Batches must be in arrival order.
    The ``columns`` of the retained events are relayed to the queries named in ``consumers``.
    Without a trigger interval, all output has been written when this function returns.
    """
    state_table = runner.side_table(RECENT_ARRIVALS)
    relay = Relay(runner, "kept_events", consumers)
    events = events.select(*EVENT_KEY_COLUMNS, *ARRIVAL_ORDER, *columns)
    output_columns = ["arrived_at", *columns]

    def deduplicate_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as incoming:
            max_arrival = latest(incoming, "arrived_at")
            prev_arrivals = state_table.read()
            if max_arrival is None:
                return
            # Publish first, so a crash between the writes replays from the same state.
            deduplicated = deduplicate_redeliveries(
                incoming, prev_arrivals, dedup_window
            )
            relay.publish(deduplicated.select(output_columns), batch.tag)
            arrivals = incoming.filter(all_not_null(*EVENT_KEY_COLUMNS)).select(
                prev_arrivals.columns
            )
            arrivals = arrivals.union(prev_arrivals).filter(
                col("arrived_at") >= timestamp_literal(max_arrival - dedup_window)
            )
            last_arrivals = arrivals.groupBy(*EVENT_KEY_COLUMNS).agg(
                F.max("arrived_at").alias("arrived_at")
            )
            state_table.replace(last_arrivals, batch.tag)

    runner.claim(RECENT_ARRIVALS.name, state_table)
    query = runner.start(RECENT_ARRIVALS.name, events, deduplicate_batch, mode="append")
    if runner.interval is None:
        query.awaitTermination()
    return relay.stream(events.select(output_columns).schema)


def keep_first_occurrences(events: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` of each event's first occurrence, emitted once in update mode.

    Keys are never evicted from state, so duplicates may arrive arbitrarily late. Messages must be
    in arrival order across batches; their order within a batch does not matter.
    """
    first = F.min(struct(*ARRIVAL_ORDER, *columns)).alias("first")
    first_occurrences = (
        with_batch_time(events)
        .groupBy(_dedup_key())
        .agg(first, is_new_group().alias("is_new"))
    )
    return first_occurrences.filter("is_new").select(
        *(f"first.{name}" for name in columns)
    )
