"""Quarantine corrupt messages before they reach the KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clicktide.operators.codec import parse_and_validate_messages
from clicktide.schema import LANDED_EVENT_SCHEMA, MESSAGE_SCHEMA, to_ddl
from clicktide.session import run_concurrently
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultStore

ACCEPTED = Result("accepted", to_ddl(LANDED_EVENT_SCHEMA))
QUARANTINE = Result("quarantine", f"{to_ddl(MESSAGE_SCHEMA)}, reason string")

_VALIDATED_MESSAGES = ACCEPTED.with_columns("payload binary, reason string")


def validate_and_store_messages(messages: DataFrame, store: ResultStore) -> None:
    """Store valid messages as typed events and quarantine the rest with their payload and a reason.

    Payloads are parsed and both results written in a single pass. The output row counts are then
    reconciled against the input.
    """
    is_invalid = col("fault").isNotNull()
    validated_df = parse_and_validate_messages(messages).withColumns(
        {
            "reason": col("fault"),
            "payload": when(is_invalid, col("payload")),
            "result": when(is_invalid, QUARANTINE.name).otherwise(ACCEPTED.name),
        }
    )
    store.replace_each(
        validated_df,
        _VALIDATED_MESSAGES,
        even_if_empty=[ACCEPTED.name, QUARANTINE.name],
    )

    dfs = (messages, store.read(ACCEPTED), store.read(QUARANTINE))
    n_input, n_accepted, n_quarantined = run_concurrently(
        messages.sparkSession, [df.count for df in dfs]
    )
    if n_accepted + n_quarantined != n_input:
        raise RuntimeError(
            f"read {n_input} messages, but accepted {n_accepted} and quarantined {n_quarantined}"
        )
