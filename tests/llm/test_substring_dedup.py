import random

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import queries, substring_dedup
from clicktide.llm.documents import keyed
from clicktide.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    order_of,
    generate_text,
    sha256,
    words_of,
)


def reference_substring_dedup(rows, window):
    """Yield each document's ID, its words, and the indices of the words to remove."""

    def shingles(text):
        words = words_of(text)
        return (" ".join(words[i : i + window]) for i in range(len(words) - window + 1))

    first_doc_by_shingle = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: order_of(row[0])):
        for shingle in shingles(text):
            first_doc_by_shingle.setdefault(shingle, doc_id)
    for doc_id, text, _ in rows:
        starts = [
            i
            for i, shingle in enumerate(shingles(text))
            if first_doc_by_shingle[shingle] != doc_id
        ]
        yield doc_id, words_of(text), {i + n for i in starts for n in range(window)}


def remaining_words(words, removed_indices):
    return [word for i, word in enumerate(words) if i not in removed_indices]


@pytest.mark.parametrize("window, gram", [(50, 8), (6, 2), (1, 8)])
def test_matches_brute_force_on_edge_cases(spark, window, gram):
    rng = random.Random(1)
    passage = words_of(generate_text("passage", 120))
    rows = edge_case_rows() + [
        (9100, "again " * 200, "a"),
        (9101, generate_text("long", 60_000)[-9000:], "a"),
    ]
    for i in rng.sample(range(150), 150):
        excerpt = passage[rng.randrange(40) : rng.randrange(85, 121)]
        parts = [
            generate_text(i, rng.randrange(60), 3),
            *excerpt,
            generate_text(-i, rng.randrange(9), 3),
        ]
        rows.append((i, rng.choice(" \n\t").join(parts), "a"))

    result = remove_repeated_passages(
        create_dataframe(spark, rows), window, gram, 20_000, 5_000
    ).collect()
    actual = [
        (
            row.doc_id,
            words_of(row.text),
            [i for start, end in row.removed_spans for i in range(start, end)],
        )
        for row in result
    ]
    expected = [
        (i, remaining_words(words, removed), sorted(removed))
        for i, words, removed in reference_substring_dedup(rows, window)
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_preserves_whitespace_and_passages_shorter_than_window(spark):
    shared_passage = generate_text(1, 50)
    short_passage = generate_text(1, 49)
    rows = [
        (1, f" {shared_passage}\n", ""),
        (2, f"a\n\nb {shared_passage}\tc \n", ""),
        (3, f"x {short_passage} y", ""),
    ]
    result_df = remove_repeated_passages(create_dataframe(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows_equal(
        result_df, [(1, rows[0][1], 0), (2, "a\n\nb\tc \n", 50), (3, rows[2][1], 0)]
    )


def test_boilerplate_line_does_not_cause_bucket_skew(spark):
    boilerplate = generate_text("line", 30)
    rows = [
        (i, f"{generate_text(i, 40)} {boilerplate} {generate_text(~i, 40)}", "")
        for i in range(300)
    ]
    keyed_df = keyed(create_dataframe(spark, rows))
    _, frequent_ngrams = substring_dedup._count_ngrams(keyed_df, 8, 10**6)
    batch = pa.concat_batches(keyed_df.toArrow().to_batches())

    def max_bucket_size(demoted_ngrams):
        minimisers = substring_dedup._super_k_mers(batch, 50, 8, demoted_ngrams)[2]
        return np.unique(minimisers, return_counts=True)[1].max()

    assert max_bucket_size(frequent_ngrams) < 10 < max_bucket_size(frequent_ngrams[:0])


def test_query_matches_brute_force(spark, shop_dir, sample_rows):
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            sha256(" ".join(remaining_words(words, removed))),
        )
        for doc_id, words, removed in reference_substring_dedup(sample_rows, 50)
    ]
    assert_rows_equal(queries.repeated_passages(spark, shop_dir), expected)
