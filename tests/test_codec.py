"""Tests for encoding and decoding events as JSON messages. The malformed payloads are synthetic."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.operators.codec import (
    WIRE_FIELDS,
    decode_events,
    decode_purchases,
    encode_events,
    parse_and_validate_messages,
)
from clicktide.plans.ingest import publish_events
from clicktide.schema import (
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    SchemaMismatch,
    conform_to_schema,
)
from tests.comparing import (
    assert_rows_equal,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)
from tests.made_up import at, event, create_dataframe

TEXT_REQUIRING_ESCAPES = '\N{LATIN SMALL LETTER E WITH ACUTE}\t"\N{GRINNING FACE} '

# Each case is (payload, expected fault, expected non-null fields).
CASES = [
    (b"{}", None, {}),
    (b' \n{"user_id" : "a"}\r\n', None, {"user_id": "a"}),
    (b'{"event_id": 7, "item_id": -12}', None, {"event_id": "7", "item_id": "-12"}),
    (
        b'{"event_id": 123456789012345678901234}',
        None,
        {"event_id": "123456789012345678901234"},
    ),
    (
        json.dumps({"user_id": TEXT_REQUIRING_ESCAPES}).encode(),
        None,
        {"user_id": TEXT_REQUIRING_ESCAPES},
    ),
    (b'{"user_id": "", "category": "null"}', None, {"user_id": "", "category": "null"}),
    (b'{"User_Id": "a", "extra": {"user_id": "b"}, "price_usd": null}', None, {}),
    (
        b'{"corrupt": "x", "complete": false, "body": 1, "item_id": "i"}',
        None,
        {"item_id": "i"},
    ),
    (b'{"price_usd": 1.005}', None, {"price_usd": Decimal("1.01")}),
    (b'{"price_usd": -2.675}', None, {"price_usd": Decimal("-2.68")}),
    (b'{"price_usd": 1.25e3}', None, {"price_usd": Decimal("1250.00")}),
    (b'{"price_usd": 9999999999.99}', None, {"price_usd": Decimal("9999999999.99")}),
    (b'{"price_usd": 10000000000}', None, {"price_usd": Decimal(10**10)}),
    (b'{"price_usd": -1e25}', None, {"price_usd": Decimal(-(10**25))}),
    (
        b'{"user_id": {"a": 1}, "item_id": true, "category": [], "event_id": 1.5}',
        None,
        {},
    ),
    (
        b'{"user_id": "{}", "item_id": "true"}',
        None,
        {"user_id": "{}", "item_id": "true"},
    ),
    (
        b'{"session_id": "12e5", "event_id": 12e5, "seal": {}}',
        None,
        {"session_id": "12e5"},
    ),
    (b'{"timestamp": "2024-01-01T00:00:01Z"}', None, {"event_time": at(1)}),
    (
        b'{"timestamp": "2024-01-01T05:30:00.000001+05:30"}',
        None,
        {"event_time": at(0.000001)},
    ),
    (b'{"timestamp": "2023-12-31T16:00:00.5-08:00"}', None, {"event_time": at(0.5)}),
    (
        b'{"price_usd": "free", "timestamp": "soon", "user_id": "a"}',
        "bad_price",
        {"user_id": "a"},
    ),
    (b'{"price_usd": true}', "bad_price", {}),
    (b'{"price_usd": "NaN"}', "bad_price", {}),
    (b'{"price_usd": {"amount": 1}, "item_id": "i"}', "bad_price", {"item_id": "i"}),
    (
        b'{"timestamp": "2024-02-30T00:00:00Z", "user_id": "a"}',
        "bad_timestamp",
        {"user_id": "a"},
    ),
    (b'{"timestamp": "2024-01-01T00:00:00"}', "bad_timestamp", {}),
    (b'{"timestamp": "2024-01-01"}', "bad_timestamp", {}),
    (b'{"timestamp": "01/02/2024 10:00"}', "bad_timestamp", {}),
    (b'{"timestamp": 1704067200}', "bad_timestamp", {}),
    (None, "empty", {}),
    (b"", "empty", {}),
    (b" ", "not_json", {}),
    (b"null", "not_json", {}),
    (b"17", "not_json", {}),
    (b'"text"', "not_json", {}),
    (b'[{"user_id": "a"}]', "not_json", {}),
    (b'{"user_id": "a"', "not_json", {}),
    (b'{"user_id": "a", "extra": {"b": 1}', "not_json", {}),
    (b'{"user_id": "a"}{"user_id": "b"}', "not_json", {}),
    (b'{"user_id": "a"}}', "not_json", {}),
    (b'{"user_id": "a"},"x":1', "not_json", {}),
    (b'{"user_id": "a"},"complete":true} junk', "not_json", {}),
    (b'{"user_id": "a"},{"user_id": "b"}', "not_json", {}),
    (b'{"user_id": "a"},{"seal": "guess"}]} junk', "not_json", {}),
    (b'],"list":[{"user_id": "a"}', "not_json", {}),
    (b"{'user_id': 'a'}", "not_json", {}),
    (b'{"user_id": "\xff"}', "not_json", {}),
]


def create_messages_dataframe(spark, payloads):
    rows = [
        {"msg_offset": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    return create_dataframe(spark, rows, MESSAGE_SCHEMA)


def test_parses_expected_fields_and_fault_for_each_payload(spark):
    parsed_df = parse_and_validate_messages(
        create_messages_dataframe(spark, [case[0] for case in CASES])
    )
    rows = parsed_df.orderBy("msg_offset").toArrow().to_pylist()
    for case, row in zip(CASES, rows, strict=True):
        non_null_fields = {
            name: row[name] for name in EVENT_SCHEMA.names if row[name] is not None
        }
        assert (row["payload"], row["fault"], non_null_fields) == case


@pytest.mark.parametrize(
    "columns", [EVENT_SCHEMA.names, ["user_id"], ["event_time", "price_usd"]]
)
def test_column_pruning_preserves_decoded_values(spark, columns):
    messages_df = create_messages_dataframe(spark, [case[0] for case in CASES]).select(
        "msg_offset", "payload"
    )
    expected = collect_sorted_rows(
        parse_and_validate_messages(messages_df).select("msg_offset", *columns)
    )
    assert_rows_equal(decode_events(messages_df, columns), expected)


def test_decode_purchases_handles_unicode_escapes(spark):
    word = "purchase"
    escaped_variants = [
        f"{word[:n]}\\u{ord(word[n]):04x}{word[n + 1 :]}" for n in range(len(word))
    ]
    payloads = [
        f'{{"interaction_type": "{text}"}}'.encode()
        for text in [word, *escaped_variants]
    ]
    non_purchases = [
        None,
        b"purchase",
        b'{"category": "purchase"}',
        b'{"interaction_type": "purchase "}',
    ]
    purchases_df = decode_purchases(
        create_messages_dataframe(spark, payloads + non_purchases), ["price_usd"]
    )
    assert_rows_equal(
        purchases_df.select("msg_offset"),
        [(offset,) for offset in range(len(payloads))],
    )


TEXT_STRATEGY = st.none() | st.text()
EVENT_STRATEGY = st.fixed_dictionaries(
    dict.fromkeys(EVENT_SCHEMA.names, TEXT_STRATEGY)
    | {
        "event_id": TEXT_STRATEGY | st.from_regex(r"-?[0-9]{1,20}\n?", fullmatch=True),
        "price_usd": st.none()
        | st.decimals("-9999999999.99", "9999999999.99", places=2),
        "event_time": st.none()
        | st.datetimes(datetime(1900, 1, 1), timezones=st.just(timezone.utc)),
    }
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(EVENT_STRATEGY, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, events):
    decoded_df = decode_events(
        encode_events(create_dataframe(spark, events, EVENT_SCHEMA)), payload="value"
    )
    assert decoded_df.toArrow().to_pylist() == [
        {n: row[n] for n in EVENT_SCHEMA.names} for row in events
    ]


def test_only_plain_integer_ids_are_encoded_as_json_numbers(spark):
    expected = {"0": 0, "512": 512, "9" * 18: int("9" * 18)}
    expected |= {text: text for text in ["", "007", "-1", "1.0", "12\n", "٣", "1" * 19]}
    encoded_df = encode_events(
        create_dataframe(spark, [event(event_id=text) for text in expected]), "event_id"
    )
    assert {
        row.event_id: json.loads(row.value)["event_id"] for row in encoded_df.collect()
    } == expected


def test_published_messages_match_history_in_wire_format(spark, data_dir):
    published = collect_sorted_rows(publish_events(spark, data_dir))
    with connect_duckdb(data_dir) as connection:
        history = connection.sql(
            f"""SELECT {", ".join(WIRE_FIELDS[:-1])},
                       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') FROM interactions"""
        ).fetchall()
    assert sort_rows(row[:-1] for row in published) == sort_rows(history)
    for event_id, *values, message in published:
        fields = json.loads(message)
        assert list(fields) == [name for name in WIRE_FIELDS if name in fields]
        assert str(fields.get("event_id")) == str(event_id)
        assert [fields.get(name) for name in WIRE_FIELDS[1:]] == values


def test_schema_mismatch_reports_all_errors(spark):
    events_df = create_dataframe(spark, [event()]).drop("user_id")
    events_df = events_df.withColumn("event_time", events_df.event_time.cast("string"))
    with pytest.raises(
        SchemaMismatch, match="user_id is missing; event_time is string"
    ):
        conform_to_schema(events_df, EVENT_SCHEMA)
