import random

from clicktide.llm import bpe, queries
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    sha256,
)

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'S",
    "'",
    "'ll",
    "x",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\u00a0",
    "\x85",
    "\x1c",
    "12",
]
EDGE_CASE_FRAGMENTS += [
    "²",
    "é",
    "e\u0301",
    "日本",
    "😀",
    "\ufeff",
    "\x00",
    "?!",
    "<|endoftext|>",
    "\U000323b0",
]


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(2)
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 40)), "") for i in range(400)
    ]
    code_points = (chr(c) for c in range(0, 0x34000, 7) if not 0xD800 <= c < 0xE000)
    rows += [(500, "'s a".join(code_points), ""), (501, "ab" * 5000, "")]

    encoded_df = bpe.encode(create_dataframe(spark, rows), vocabulary, block_bytes=5000)
    encoder = vocabulary.encoder()
    expected = [
        (i, encoder.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows
    ]
    assert_rows_equal(bpe.decode(encoded_df, vocabulary), expected)


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    # The malformed text is synthetic test data.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    decoded_df = bpe.decode(bpe.encode(malformed_df, vocabulary), vocabulary)
    assert decoded_df.first().decoded == "a\ufffdb".encode()


def test_encode_reuses_pretokenization_exchange(spark, vocabulary):
    encoded_df = bpe.encode(create_dataframe(spark, [(1, "a b", "")]), vocabulary)
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    encoded_df = spark.sql(
        f"""VALUES (1, array({token_id}, {token_id})), (2, null), (3, array()),
        (4, array({token_id}, -1)), (5, array(999999)), (6, array({token_id}, null))"""
    ).toDF("row", "ids")
    decoded_df = bpe.decode(encoded_df, vocabulary).drop("ids")
    assert_rows_equal(
        decoded_df, [(1, b"aa"), (2, None), (3, b""), (4, None), (5, None), (6, None)]
    )


def test_query_matches_tiktoken(spark, shop_dir, sample_rows, vocabulary):
    encoder = vocabulary.encoder()
    encoded = [
        (doc_id, encoder.encode_ordinary(text), text) for doc_id, text, _ in sample_rows
    ]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(t))
        for i, ids, t in encoded
    ]
    assert_rows_equal(queries.token_round_trip(spark, shop_dir), expected)
