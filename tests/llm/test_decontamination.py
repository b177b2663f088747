import random
import re
from collections import defaultdict

import pyarrow as pa

from clicktide.llm import queries
from clicktide.llm.decontamination import mark_contamination
from clicktide.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    generate_text,
    sha256,
    read_table_rows,
)

BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def extract_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def extract_ngrams(text, ngram_size):
    terms = extract_terms(text)
    return [
        tuple(terms[i : i + ngram_size])
        for i in range(max(len(terms) - ngram_size + 1, bool(terms)))
    ]


def reference_contamination(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in extract_ngrams(text, ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, _ in rows:
        terms = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for i in range(len(terms) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(terms[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(terms), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def test_matches_reference_on_edge_cases(spark, as_if_large):
    items = [(i, generate_text(f"item{i}", 3 + i)) for i in range(20)]
    items += [(20, None), (21, "?!"), (22, "Again, AGAIN"), (None, "nobody owns this")]
    items += [
        (9, "a second text"),
        items[12],
        (23, generate_text("long", 60_000)[-80:]),
    ]
    items += [(24, "ÜNï\u00a0cöde")]
    rows = edge_case_rows() + [
        *(
            (i, f"{generate_text(i, 9)}: {text.upper().replace(' ', ' - ')}.", "")
            for i, text in items[:20]
        ),
        (30, f"{items[19][1]} {items[2][1]} {items[10][1]} a_second_text", ""),
        (31, generate_text("item19", 9), ""),
        (32, "Nobody owns this", ""),
        (33, "ends with a second", ""),
        (34, "text begins this", ""),
    ]
    result = mark_contamination(
        create_dataframe(spark, rows),
        create_dataframe(spark, items, BENCHMARK_ITEM_SCHEMA),
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    assert_rows_equal(result.select(columns), reference_contamination(rows, items, 10))


def test_proximity_search_matches_reference_across_segments_and_blocks(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, generate_text(i, rng.randrange(40), 4), "") for i in range(60)]
    items = [(i, generate_text(f"q{i}", rng.randrange(1, 8), 5)) for i in range(12)]

    def contains_subsequence(span, ngram):
        remaining_terms = iter(span)
        return all(term in remaining_terms for term in ngram)

    def is_minimal_match(span, ngram):
        has_shorter_match = contains_subsequence(
            span[1:], ngram
        ) or contains_subsequence(span[:-1], ngram)
        return contains_subsequence(span, ngram) and not has_shorter_match

    expected = {
        (doc_id, item_id, slop == 0, position)
        for doc_id, terms in ((row[0], extract_terms(row[1])) for row in rows)
        for item_id, item_text in items
        for ngram in extract_ngrams(item_text, 4)
        for slop in range(3)
        for start in range(len(terms) - len(ngram) - slop + 1)
        if is_minimal_match(terms[start : start + len(ngram) + slop], ngram)
        for position in range(start, start + len(ngram) + slop)
    }
    PhraseIndex.build(
        create_dataframe(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    index = PhraseIndex(spark, str(tmp_path / "index"))
    matches = index.search(
        create_dataframe(spark, items, BENCHMARK_ITEM_SCHEMA),
        window=4,
        slop=2,
        block_bytes=200,
    ).collect()
    assert {
        (m.id, m.item_id, m.exact, i) for m in matches for i in range(m.start, m.end)
    } == expected


def test_inserted_words_produce_only_a_near_match(spark):
    items = create_dataframe(spark, [(1, "a b c d e f g h i j")], BENCHMARK_ITEM_SCHEMA)
    rows = [(1, "a b c X d e f g Y h i j", ""), (2, "a b c X d e Z f g Y h i j", "")]
    columns = ["doc_id", "near_item_ids", "contaminated"]
    result = mark_contamination(create_dataframe(spark, rows), items).select(columns)
    assert_rows_equal(result, [(1, [1], False), (2, [], False)])
    assert (
        mark_contamination(create_dataframe(spark, rows), items.limit(0))
        .filter("contaminated")
        .isEmpty()
    )


def test_query_matches_reference(spark, shop_dir, sample_rows):
    items = read_table_rows(shop_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_contamination(
            sample_rows, items, 10
        )
    ]
    assert_rows_equal(
        queries.benchmark_overlap(spark, shop_dir).drop("n_near_items"), expected
    )
