"""Synthetic test documents, as ``(doc_id, text, source)`` rows."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names of the intermediate columns that operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id digest site line words key node count _key _found _hash _salt _words _class _block _entry3"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def order_of(doc_id):
    return (doc_id is None, doc_id or 0)


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def edge_case_rows():
    """Return documents that cover edge cases.

    Includes nulls, blank text, special characters, a very long text, a duplicate row, and duplicate
    or extreme IDs.
    """
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\r\x0b\x0c ", "a"),
        (9004, "Ünï\u00a0cöde \x1c 😀 x\x00y\u2028z\r\n\n#$ <b>\nÜnï\u00a0cöde", "b"),
        (9005, generate_text("long", 60_000), "b"),
        (9006, "again " * 3000, "b"),
        (9007, generate_text("twice", 70), "c"),
        (9007, generate_text("twice", 70), "c"),
        (9008, generate_text("one", 60), "c"),
        (9008, generate_text("other", 60), "c"),
        (None, generate_text("nameless", 60), "c"),
        (None, generate_text("twice", 70), None),
        (None, None, None),
        (-(2**63), generate_text("least", 55), "a"),
    ]


def create_dataframe(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(partitions)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_rows_equal(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual, expected = Counter(_to_hashable(df.collect())), Counter(
        _to_hashable(list(expected))
    )
    unexpected, missing = (
        str(list(rows))[:600] for rows in (actual - expected, expected - actual)
    )
    assert (unexpected, missing) == ("[]", "[]")
