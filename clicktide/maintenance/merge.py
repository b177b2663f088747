"""Merge events from a topic into the event history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from clicktide.functions.measures import all_not_null
from clicktide.operators.codec import parse_and_validate_messages
from clicktide.schema import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_KEY_COLUMNS,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    to_ddl,
)
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultStore
from clicktide.workspace import cached

MERGED_EVENTS = Result("events", to_ddl(HISTORY_SCHEMA))
REJECTED = Result("rejected", to_ddl(MESSAGE_SCHEMA))


def seed_events(history: DataFrame, store: ResultStore) -> None:
    """Initialize the merged table from ``history``, unless it is already seeded."""
    store.table(MERGED_EVENTS).replace(history, tag="seed")


def merge_messages(messages: DataFrame, store: ResultStore) -> None:
    """Append new events, deduplicated by earliest arrival. Existing rows are never updated.

    Messages without a session or event id go to the rejected table. Both appends skip rows that are
    already stored, so the merge is idempotent and can be resumed at any point.
    """
    events_table = store.table(MERGED_EVENTS)
    rejected_table = store.table(REJECTED)
    key_cols = list(EVENT_KEY_COLUMNS)
    offset_cols = ["partition_no", "msg_offset"]
    has_key = all_not_null(*key_cols)
    value_cols = [name for name in EVENT_SCHEMA.names if name not in key_cols]

    rejected_payload = when(~has_key, col("payload"))
    parsed_df = parse_and_validate_messages(messages).withColumn(
        "payload", rejected_payload
    )
    with cached(parsed_df):
        deduplicated_df = (
            parsed_df.filter(has_key)
            .groupBy(*key_cols)
            .agg(F.min(struct(*ARRIVAL_ORDER, *value_cols)).alias("first"))
            .select(*key_cols, "first.*", lit(None).alias("batch_no"))
        )
        # The count deduplicates keys map-side, before the shuffle, to avoid hot keys in the join.
        existing_keys_df = (
            events_table.read_for(parsed_df, key_cols)
            .groupBy(*key_cols)
            .count()
            .filter("count > 0")
        )
        events_table.write(
            deduplicated_df.join(existing_keys_df, key_cols, "left_anti")
        )
        rejected_table.write(
            parsed_df.filter(~has_key).join(
                rejected_table.read(), offset_cols, "left_anti"
            )
        )
