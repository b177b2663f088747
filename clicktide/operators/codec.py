"""JSON serialization and deserialization of typed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    octet_length,
    struct,
    to_json,
    when,
)

from clicktide.functions.measures import is_purchase
from clicktide.functions.wire import (
    TIMESTAMP_FORMAT,
    may_contain_json_string,
    parse_json_envelope,
    parse_iso_timestamp,
    parse_canonical_integer,
    unwrap_json_envelope,
    extract_string_or_integer,
)
from clicktide.schema import EVENT_SCHEMA, PRICE_TYPE, PURCHASE

# Wire message fields, in the order that producers write them.
WIRE_FIELDS = (
    "event_id",
    "session_id",
    "user_id",
    "item_id",
    "category",
    "price_usd",
    "interaction_type",
    "timestamp",
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

_COLUMN_TO_WIRE_FIELD = dict(zip(EVENT_COLUMNS, WIRE_FIELDS))


def with_json_fields(
    df: DataFrame, payload: str, fields: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``fields`` of the JSON ``payload`` as a struct of strings, or null if it is malformed."""
    envelope = parse_json_envelope(col(payload), fields)
    # explode() blocks predicate pushdown; each pushed-down filter would parse the payload again.
    parsed = df.withColumn(output_column, explode(array(envelope)))
    return parsed.withColumn(output_column, unwrap_json_envelope(col(output_column)))


def parse_event_column(
    wire_struct: Column, column: str, payload: str = "payload"
) -> Column:
    """Parse one typed event column from the struct of strings extracted from ``payload``."""
    raw_value = wire_struct[_COLUMN_TO_WIRE_FIELD[column]]
    if column == "price_usd":
        return raw_value.try_cast(PRICE_TYPE)
    if column == "event_time":
        return parse_iso_timestamp(raw_value)
    return extract_string_or_integer(raw_value, col(payload), column)


def decode_events(
    messages: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    payload: str = "payload",
) -> DataFrame:
    """Replace the payload with the event ``columns`` in a batch or streaming DataFrame.

    An unparseable field becomes null without affecting the others; a payload that is not a JSON
    object yields all nulls. The parser skips unrequested fields, so request only those needed.
    """
    parsed = with_json_fields(
        messages, payload, [_COLUMN_TO_WIRE_FIELD[name] for name in columns], "_wire"
    )
    typed_columns = {
        name: parse_event_column(col("_wire"), name, payload) for name in columns
    }
    return parsed.withColumns(typed_columns).drop(payload, "_wire")


def decode_purchases(
    messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Decode only purchase events, pre-filtering to avoid parsing messages that cannot match."""
    candidates = messages.filter(may_contain_json_string(col("payload"), PURCHASE))
    required_columns = list(dict.fromkeys([*columns, "interaction_type"]))
    return decode_events(candidates, required_columns).filter(is_purchase())


def parse_and_validate_messages(messages: DataFrame) -> DataFrame:
    """Add the eight event columns and ``fault`` to each message, keeping its payload.

    ``fault`` is the first matching error of ``empty``, ``not_json``, ``bad_price`` and
    ``bad_timestamp``, or null for a valid message. Missing, null and extra fields are allowed.
    """
    payload = col("payload")
    wire_struct = col("_wire")
    error_code = (
        when(payload.isNull() | (octet_length(payload) == 0), "empty")
        .when(wire_struct.isNull(), "not_json")
        .when(
            wire_struct["price_usd"].isNotNull() & col("price_usd").isNull(),
            "bad_price",
        )
        .when(
            wire_struct["timestamp"].isNotNull() & col("event_time").isNull(),
            "bad_timestamp",
        )
    )
    return (
        with_json_fields(messages, "payload", WIRE_FIELDS, "_wire")
        .withColumns(
            {name: parse_event_column(wire_struct, name) for name in EVENT_COLUMNS}
        )
        .withColumn("fault", error_code)
        .drop("_wire")
    )


def encode_events(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialize each event to one line of JSON in ``value``, after the ``passthrough_columns``.

    The output round-trips through ``decode_events``. Null fields are omitted, which also ensures
    that ``event_id`` is written as either a number or a string, never both.
    """
    numeric_id = parse_canonical_integer(col("event_id"))
    message = struct(
        numeric_id.alias("event_id"),
        when(numeric_id.isNull(), col("event_id")).alias("event_id"),
        *WIRE_FIELDS[1:-1],
        col("event_time").alias("timestamp"),
    )
    options = {
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return events.select(*passthrough_columns, to_json(message, options).alias("value"))
