from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, sequence

from clicktide.llm import queries
from clicktide.llm.line_dedup import remove_widespread_lines, find_cross_site_lines
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    generate_text,
    words_of,
)


def reference_line_dedup(rows, min_sites, max_share=1.0):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(words_of, (text or "").split("\n")):
            sites_by_line[tuple(words_of(line.lower()))].add(site)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        removed_lines = [
            line
            for line in lines
            if len(sites_by_line[tuple(words_of(line.lower()))]) >= min_sites
        ]
        n_removed_words = len(words_of(" ".join(removed_lines)))
        if not removed_lines or n_removed_words > max_share * len(words_of(text)):
            yield doc_id, 0, 0, text
        else:
            yield doc_id, len(removed_lines), n_removed_words, "\n".join(
                line for line in lines if line not in removed_lines
            )


@pytest.mark.parametrize("max_share", [1.0, 0.5])
def test_matches_reference_on_edge_cases(spark, as_if_large, max_share):
    rows = [
        *(
            (i, f"We use  COOKIES\n{generate_text(i, 9)}\n\nwe use cookies\r", f"s{i}")
            for i in range(30)
        ),
        *(
            (100 + i, f"{generate_text(100 + i, 9)}\none site only", "hot")
            for i in range(60)
        ),
        *(
            (200 + i, "three sites\nx", site)
            for i, site in enumerate(["a", "b", None, None])
        ),
        *((300 + i, "two sites", site) for i, site in enumerate(["a", None, None])),
        (0, "we use cookies\nbut this is another text", "s1"),
        (0, "we use cookies\nbut this is another text", "s1"),
        *edge_case_rows(),
    ]
    result = remove_widespread_lines(
        create_dataframe(spark, rows), min_sites=3, max_removed_share=max_share
    )
    columns = ["doc_id", "n_removed_lines", "n_removed_words", "text"]
    assert_rows_equal(result.select(columns), reference_line_dedup(rows, 3, max_share))


def test_threshold_is_exact_despite_sketch_error(spark):
    sites = explode(sequence(col("id") * 10_000 + 1, col("id") * 10_001))
    lines = spark.range(100, 900, 3).select(
        col("id").alias("line"), sites.alias("site")
    )
    cross_site_lines = find_cross_site_lines(lines, min_sites=400, sketch_bits=6)
    assert_rows_equal(cross_site_lines, [(n,) for n in range(400, 900, 3)])


def test_query_matches_reference(spark, shop_dir, sample_rows):
    cleaned_df = queries.texts_without_widespread_lines(spark, shop_dir)
    assert_rows_equal(cleaned_df, reference_line_dedup(sample_rows, 10))
