import pytest
from pyspark.sql.functions import xxhash64

from clicktide.llm import queries
from clicktide.llm.documents import non_null_doc_id, text_or_empty
from clicktide.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    generate_text,
)

ROWS = [
    (i, generate_text(i % 200, 1 + i % 90), "hot") for i in range(300)
] + edge_case_rows()


def split(bucket, max_bytes, prefix=""):
    """Assign ``(doc_id, hash_bits, n_bytes)`` rows to shards using standard extendible hashing."""
    bucket_bytes = sum(row[2] for row in bucket)
    if bucket_bytes <= max_bytes or len({row[1] for row in bucket}) == 1:
        for doc_id, _, n_bytes in bucket:
            yield doc_id, n_bytes, f"s{prefix}", len(
                prefix
            ), bucket_bytes, bucket_bytes > max_bytes
    else:
        for child_prefix in (prefix + "0", prefix + "1"):
            yield from split(
                [row for row in bucket if row[1].startswith(child_prefix)],
                max_bytes,
                child_prefix,
            )


@pytest.mark.parametrize("limit", [300, 9000, 10**9])
def test_matches_reference_extendible_hashing(spark, limit):
    docs = create_dataframe(spark, ROWS)
    hashed_rows = docs.select(
        "doc_id", xxhash64(non_null_doc_id(), text_or_empty()), "text"
    ).collect()
    bucket = [
        (i, f"{h % 2**64:064b}", len((text or "").encode()))
        for i, h, text in hashed_rows
    ]
    assert_rows_equal(
        assign_shards(docs, limit).drop("text", "source"), split(bucket, limit)
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, as_if_large, tmp_path):
    written_df = write_shards(
        create_dataframe(spark, ROWS), str(tmp_path / "out"), 20_000
    )
    assert_rows_equal(written_df.select("doc_id", "text", "source"), ROWS)
    partition_dirs = [(file.parent.name,) for file in tmp_path.glob("out/*/*.parquet")]
    assert_rows_equal(
        written_df.selectExpr("'shard=' || shard").distinct(), partition_dirs
    )


def test_query_assigns_every_document_to_a_shard(spark, shop_dir, sample_rows):
    assignments = queries.document_shards(spark, shop_dir).select(
        "doc_id", "n_bytes", "oversized"
    )
    assert_rows_equal(
        assignments, [(i, len(text.encode()), False) for i, text, _ in sample_rows]
    )
