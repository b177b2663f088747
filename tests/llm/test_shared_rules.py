"""Contract tests for how all document operators handle empty input and passthrough columns."""

import pytest
from pyspark.sql.functions import lit

from clicktide.llm import bpe
from clicktide.llm.decontamination import mark_contamination
from clicktide.llm.line_dedup import remove_widespread_lines
from clicktide.llm.near_dedup import mark_near_duplicates
from clicktide.llm.quality import apply_quality_rules
from clicktide.llm.sharding import assign_shards
from clicktide.llm.substring_dedup import remove_repeated_passages
from clicktide.llm.token_shards import read_sequences, write_token_shards
from tests.llm.corpora import INTERNAL_COLUMN_NAMES, assert_rows_equal, create_dataframe


def decontaminate(docs):
    return mark_contamination(
        docs, docs.sparkSession.sql("SELECT 'q' AS item_id, 'two' AS text")
    )


# (operator, output column, expected value for the test document below)
OPERATORS = [
    (apply_quality_rules, "n_words", 2),
    (remove_widespread_lines, "n_removed_lines", 0),
    (mark_near_duplicates, "class_id", 7),
    (assign_shards, "shard", "s"),
    (remove_repeated_passages, "n_removed", 0),
    (decontaminate, "n_hit", 1),
]


def create_docs_with_extra_columns(spark, *extra_columns):
    docs = create_dataframe(spark, [(7, "two words", "a")])
    return docs.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


@pytest.mark.parametrize("operator, column, value", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(
    spark, operator, column, value
):
    result = operator(create_docs_with_extra_columns(spark, column.upper(), "a.b"))
    assert_rows_equal(
        result.select(*INTERNAL_COLUMN_NAMES, "`a.b`", column),
        [(*INTERNAL_COLUMN_NAMES, "a.b", value)],
    )


@pytest.mark.parametrize("operator, column, value", OPERATORS)
def test_empty_input_returns_no_rows(spark, operator, column, value):
    assert (
        operator(create_dataframe(spark, [])).select("doc_id", "text", column).collect()
        == []
    )


def test_tokenizers_ignore_extra_columns(spark, vocabulary, tmp_path):
    docs = create_docs_with_extra_columns(spark, "ids", "slot", "file", "row")
    token_ids = vocabulary.encoder().encode_ordinary("two words")
    assert_rows_equal(bpe.encode(docs, vocabulary), [(7, token_ids)])
    written_df = write_token_shards(docs, vocabulary, str(tmp_path))
    assert_rows_equal(
        written_df.select("slot", "n_tokens", "doc_ids"), [(0, len(token_ids) + 1, [7])]
    )


def test_tokenizers_handle_empty_input(spark, vocabulary, tmp_path):
    assert (
        bpe.decode(
            bpe.encode(create_dataframe(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    assert (
        write_token_shards(
            create_dataframe(spark, []), vocabulary, str(tmp_path)
        ).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
