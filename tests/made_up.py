"""Builders for small test tables. All users, items and malformed payloads are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clicktide.schema import (
    CATALOG_SCHEMA,
    EVENT_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    SHOPPER_SCHEMA,
)

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START_TIME`` (Monday, 2024-01-01 UTC)."""
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def event(time=0, kind="view", user="u", item="A", session="s", price="1.00", **others):
    """Build a history table row; ``time`` is in seconds since ``START_TIME``."""
    return {
        "event_id": None,
        "session_id": session,
        "user_id": user,
        "item_id": item,
        "category": "books",
        "price_usd": None if price is None else Decimal(price),
        "interaction_type": kind,
        "event_time": at(time),
        "arrived_at": at(time or 0),
        "batch_no": 0,
    } | others


def payload(row):
    """Serialise a history row to the JSON payload a producer would send."""
    fields = {name: row[name] for name in EVENT_SCHEMA.names[:-1]}
    fields["price_usd"] = None if row["price_usd"] is None else float(row["price_usd"])
    fields["timestamp"] = row["event_time"] and row["event_time"].isoformat()
    return json.dumps(fields).encode()


def message(row, offset, partition=0):
    return {
        "partition_no": partition,
        "msg_offset": offset,
        "arrived_at": row["arrived_at"],
        "payload": payload(row),
    }


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(spark, rows, schema=HISTORY_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_parquet_file(table_dir, rows, schema=HISTORY_SCHEMA):
    """Atomically add one Parquet file to a table directory."""
    table_dir = Path(table_dir)
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(create_arrow_table(rows, schema), staging_path)
    staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, history=(), messages=(), catalog=(), shoppers=(), feed=()):
    """Write all five tables to ``data_dir``, splitting history and messages into three files each."""
    data_dir = Path(data_dir)
    for part in range(3):
        add_parquet_file(
            data_dir / "interactions.parquet", history[part::3], HISTORY_SCHEMA
        )
        add_parquet_file(
            data_dir / "topic_messages.parquet", messages[part::3], MESSAGE_SCHEMA
        )
    add_parquet_file(data_dir / "item_catalog.parquet", catalog, CATALOG_SCHEMA)
    add_parquet_file(data_dir / "shoppers.parquet", shoppers, SHOPPER_SCHEMA)
    feed_schema = pa.schema(
        {
            "event_id": pa.int64(),
            "ts": pa.timestamp("us"),
            "user_id": pa.int64(),
            "event_type": pa.string(),
            "value": pa.float64(),
            "props": pa.string(),
        }
    )
    pq.write_table(
        pa.Table.from_pylist(list(feed), feed_schema), data_dir / "events.parquet"
    )
    return str(data_dir)


# Twelve events in two batches, covering one-second, one-minute and five-minute window boundaries.
GOLDEN_EVENTS = [
    event(time, kind, user, item, session, price, category=category, batch_no=batch)
    for batch, session, user, item, category, price, kind, time in [
        (0, "s1", "u1", "A", "books", "10.10", "view", 0.1),
        (0, "s2", "u2", "A", "books", "10.10", "view", 0.9),
        (0, "s1", "u1", "A", "books", "10.10", "click", 1),
        (0, "s3", "u3", "B", "games", "20.25", "view", 1.5),
        (0, "s1", "u1", "A", "books", "10.10", "add_to_cart", 10),
        (0, "s1", "u1", "A", "books", "10.10", "purchase", 30),
        (1, "s4", "u3", "A", "books", "10.10", "view", 0.5),
        (1, "s3", "u3", "B", "games", "20.25", "click", 40),
        (1, "s5", "u4", "C", "games", "5.05", "purchase", 59.999999),
        (1, "s6", "u1", "C", "games", "5.05", "purchase", 60),
        (1, "s7", "u2", "D", "tools", "7.00", "share", 299),
        (1, "s8", "u1", "B", "games", "20.25", "view", 300),
    ]
]

# Strings that differ in case, whitespace or Unicode normalisation; the last two sort in reverse in UTF-16.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "Other",
    "a",
    "A",
    "a ",
    "é",
    "é",
    'q"\t\\\n',
    "～",
    "\U0001f600",
]
_BOUNDARY_OFFSETS_SECONDS = [
    *(0, 0, 0.000001, 0.999999, 1, 59.999999, 60, 60.000001),
    *(180, 180.000001, 300, 1800, 1800.000001),
]
_INTERACTION_TYPES = (
    ["view"] * 4 + ["click", "add_to_cart", "purchase"] * 2 + ["View", "a>b", None]
)
_LIST_PRICES = [None, *map(Decimal, ["0.10", "5.00", "5.00", "19.99", "70.00"])]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"17",
    b'[{"user_id": "a"}]',
    b'{"user_id": "a", "interaction_type": "purchase"',
    b'{"user_id": "a"} and more',
    b'{"user_id": "a"},"x":1',
    b'{"user_id": [1], "price_usd": 1e12, "interaction_type": "purchase", "category": "true"}',
    b'{"user_id": "\xff"}',
    b"{}",
    b'{"price_usd": "free", "timestamp": "soon", "interaction_type": "purchase", "category": "a"}',
    b'{"price_usd": true, "item_id": 12, "context": {"user_id": "nested"}}',
    b'{"price_usd": 1.005, "timestamp": "2024-02-30T00:00:00Z", "interaction_type": "purchase"}',
    b'{"event_id":7,"session_id":"s1","timestamp":"1970-01-01T00:00:05+01:00","item_id":"a"}',
]


def generate_edge_case_tables(seed, size=1200):
    """Generate tables with ties, window boundaries, nulls, duplicates, clock skew and hot keys."""
    rng = random.Random(seed)

    def sample_skewed_key(prefix, cardinality):
        draw = rng.random()
        if draw < 0.33:
            return f"{prefix}0"
        if draw < 0.5:
            return rng.choice([None, None, *_EDGE_CASE_STRINGS])
        return f"{prefix}{rng.randrange(cardinality)}"

    history = []
    for _ in range(size):
        batch_index = rng.randrange(5)
        base_seconds = (batch_index * 9 + rng.choice([0, 0, 1])) * 86400 + rng.choice(
            [0, 120, 1800, 43200]
        )
        event_seconds = (
            base_seconds
            + rng.choice(_BOUNDARY_OFFSETS_SECONDS)
            - rng.choice([0] * 8 + [9 * 86400, 17 * 86400])
        )
        invalid_event_seconds = rng.choice(
            [None, -START_TIME.timestamp() - 90.5, -START_TIME.timestamp() + 7]
        )
        row = event(
            invalid_event_seconds if rng.random() < 0.06 else event_seconds,
            rng.choice(_INTERACTION_TYPES),
            sample_skewed_key("u", 25),
            sample_skewed_key("i", 20),
            sample_skewed_key("s", 120),
            rng.choice(
                [None, "0.00", "-3.10", "0.10", "0.20", "19.99", "19.99", "9999999.99"]
            ),
            event_id=rng.choice([None, "", "007", "1" * 19, *map(str, range(25))]),
            category=sample_skewed_key("c", 7),
            arrived_at=at(base_seconds + rng.choice([0, 60, 61, 1800])),
            batch_no=[-1, 2, 3, 10, 11][batch_index],
        )
        history += [row] * rng.choice([1] * 30 + [2, 7])

    rng.shuffle(history)
    redelivered_rows = [
        row | {"event_id": str(rng.randrange(40))} for row in history[: size // 2]
    ]
    offsets = rng.sample(
        range(65_000, 65_000 + size * 2),
        len(redelivered_rows) + len(_MALFORMED_PAYLOADS),
    )
    messages = [
        message(row, offsets.pop(), rng.choice([0, 0, 0, 5]))
        for row in redelivered_rows
    ]
    messages += [
        message(rng.choice(history), offsets.pop(), 1) | {"payload": malformed_payload}
        for malformed_payload in _MALFORMED_PAYLOADS
    ]
    catalog = [
        {
            "item_id": item,
            "category": rng.choice([None, "", "unknown", "c0", "c0", "c0", "c1", "c1"]),
            "price_usd": rng.choice(_LIST_PRICES),
        }
        for item in [
            *_EDGE_CASE_STRINGS[::2],
            *(f"i{index}" for index in range(30) if index != 3),
        ]
    ]
    shoppers = [{"user_id": user} for user in ["", "u0", "u0", "u1", "never.seen"]]
    props = [
        None,
        "",
        "{",
        '{"k": -1}',
        '{"k": 1000}',
        '{"k": 2.5}',
        '{"x":{"k":1}}',
        '{"k": "7"}',
    ]
    feed = [
        {
            "event_id": event_id,
            "event_type": rng.choice(
                [None, "view", "click", "signup", "purchase", "error"]
            ),
            "props": rng.choice([*props, '{"k": 0}', '{"k": 7}', '{"k": 999}']),
        }
        for event_id in range(100)
    ]
    return dict(
        history=history,
        messages=messages,
        catalog=catalog,
        shoppers=shoppers,
        feed=feed,
    )
