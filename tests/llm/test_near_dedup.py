import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import queries
from clicktide.llm.bucket_links import SimilarityConfig, find_similarity_edges
from clicktide.llm.dart_minhash import WeightedSets, compute_signatures
from clicktide.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    order_of,
    generate_text,
    words_of,
)


def shingles(text):
    words = words_of(text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_similar_pairs(texts):
    shingle_counts = {text: shingles(text) for text in texts}
    texts_by_shingle = defaultdict(list)
    for text, text_shingles in shingle_counts.items():
        for shingle in text_shingles:
            texts_by_shingle[shingle].append(text)
    for a, b in {
        pair for group in texts_by_shingle.values() for pair in combinations(group, 2)
    }:
        intersection_size = (shingle_counts[a] & shingle_counts[b]).total()
        if 5 * intersection_size >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - intersection_size
        ):
            yield a, b


def reference_near_dedup(rows):
    """Yield each row's document ID and the minimum ID in its duplicate cluster."""
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    clusters = connected_components(ids_by_text, find_similar_pairs(ids_by_text))
    for doc_id, text, _ in rows:
        yield doc_id, min(
            (i for member in clusters[text or ""] for i in ids_by_text[member]),
            key=order_of,
        )


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def near_duplicate_texts():
    """Return texts that exercise near-duplicate detection.

    Includes a large group around the similarity threshold, a transitive chain of edits, texts
    quoting the same passage, and pairs at and just below the threshold.
    """
    base_text = generate_text("base", 150)
    edit_chain = [generate_text("chain", 100)]
    for step in range(12):
        edit_chain.append(mutate_text(edit_chain[-1], 1, step))
    return [
        *(mutate_text(base_text, 1 + i % 5, i) for i in range(90)),
        *edit_chain,
        *(f"{generate_text('quote', 80)} {generate_text(i, 5 + i)}" for i in range(30)),
        *(generate_text("at", n) for n in (84, 104)),
        *(generate_text("below", n) for n in (83, 104)),
        *("Two words", "two  WORDS", "two words more"),
    ]


@pytest.mark.parametrize("n_elements", [1, 7, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    weights = np.random.default_rng(n_elements).uniform(0.2, 4, (2, n_elements))
    elements = np.tile(np.arange(n_elements, dtype=np.uint64), 2)
    weighted_sets = WeightedSets(
        2, np.repeat([0, 1], n_elements), elements, weights.ravel()
    )
    first_signature, second_signature = compute_signatures(weighted_sets, 4000)
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first_signature == second_signature).mean() == pytest.approx(
        jaccard, abs=0.03
    )
    first_set = WeightedSets(1, *(column[:n_elements] for column in weighted_sets[1:]))
    assert (compute_signatures(first_set, 4000)[0] == first_signature).all()


def test_matches_reference_on_edge_cases_with_small_tiles(spark, as_if_large):
    texts = near_duplicate_texts() + [generate_text("copied", 30)] * 70
    rows = (
        list(zip(random.Random(4).sample(range(500), len(texts)), texts, "a" * 500))
        + edge_case_rows()
    )
    result = mark_near_duplicates(
        create_dataframe(spark, rows), SimilarityConfig(tile_bytes=80_000)
    )
    assert_rows_equal(result.select("doc_id", "class_id"), reference_near_dedup(rows))


def test_oversized_bucket_preserves_connected_components(spark):
    texts = near_duplicate_texts()
    schema = pa.schema(
        {"node": pa.int64(), "text": pa.string(), "weight": pa.float64()}
    )
    nodes = create_dataframe(
        spark, [(i, t, shingles(t).total()) for i, t in enumerate(texts)], schema
    )
    bucket_members = nodes.selectExpr(
        "1L as bucket", "node", "100L as size", "0L as leader"
    )
    edges = find_similarity_edges(
        bucket_members, nodes, SimilarityConfig(tile_bytes=1000)
    ).collect()
    components = connected_components(texts, ((texts[a], texts[b]) for a, b in edges))
    assert components == connected_components(texts, find_similar_pairs(texts))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = edge_case_rows() + [
        (5, generate_text(5, 90), "a"),
        (5, generate_text(5, 91), "a"),
    ]
    deduplicated_df = drop_near_duplicates(create_dataframe(spark, rows)).select(
        "doc_id"
    )
    expected_ids = [5, 9001, 9003, 9004, 9005, 9006, 9007, 9008, 9008, None, -(2**63)]
    assert_rows_equal(deduplicated_df, [(doc_id,) for doc_id in expected_ids])


def test_query_matches_reference(spark, shop_dir, sample_rows):
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in reference_near_dedup(sample_rows)
    ]
    assert_rows_equal(queries.near_duplicate_classes(spark, shop_dir), expected)
