import re
from collections import Counter, defaultdict

from clicktide.llm import queries
from clicktide.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    edge_case_rows,
    generate_text,
    words_of,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FILTER_RESULT_COLUMNS = ["base_failed", "kept", "n_removed_lines", "n_removed_words"]


def compute_text_metrics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_results(rows, rules):
    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            if words_of(line):
                texts_by_host_line[host, tuple(words_of(line.lower()))].add(text)
                texts_by_host[host].add(text)

    def is_boilerplate(host, line):
        doc_frequency = len(texts_by_host_line[host, tuple(words_of(line.lower()))])
        exceeds_max_share = (
            doc_frequency >= rules.min_line_documents
            and doc_frequency > rules.max_line_share * len(texts_by_host[host])
        )
        return doc_frequency > rules.max_line_documents or exceeds_max_share

    for doc_id, text, host in rows:
        metrics, lines = compute_text_metrics(text or ""), (text or "").split("\n")
        removed_lines = [line for line in lines if is_boilerplate(host, line)]
        n_removed_words = len(words_of(" ".join(removed_lines)))
        base_failed = metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0]
        is_retained = (
            not base_failed and n_removed_words <= rules.max_removed_share * metrics[0]
        )
        cleaned_text = text and "\n".join(
            line for line in lines if not is_boilerplate(host, line)
        )
        yield doc_id, *metrics, base_failed, is_retained, len(
            removed_lines
        ), n_removed_words, cleaned_text


def test_matches_reference_on_edge_cases(spark, as_if_large):
    menu_text = generate_text("menu", 40)
    duplicate_text = generate_text("copied", 80)
    rows = [
        *(
            (i, f"{generate_text(i, 30 + i)}\n{menu_text}\n\n  Home  PAGE ", "a")
            for i in range(20)
        ),
        *(
            (20 + i, f"home page\n{generate_text(20 + i, 49)}\nhome page", None)
            for i in range(4)
        ),
        *((30 + i, f"{generate_text(30 + i, 60)}\n{menu_text}", "b") for i in range(2)),
        *((40 + i, duplicate_text, "a") for i in range(20)),
        (60, generate_text(60, 49), "b"),
        (
            61,
            " ".join(
                [generate_text(61, 15), generate_text(62, 30), generate_text(61, 15)]
            ),
            "b",
        ),
        (
            62,
            " ".join(
                [generate_text(61, 15), generate_text(62, 29), generate_text(61, 15)]
            ),
            "b",
        ),
        (63, "a a a a\na a a a\n \n \nA a a a", "b"),
        *edge_case_rows(),
    ]
    rules = QualityRules(
        max_line_documents=10, max_line_share=0.5, min_line_documents=3
    )
    expected = list(reference_quality_results(rows, rules))
    result = apply_quality_rules(create_dataframe(spark, rows), rules=rules)
    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS, *FILTER_RESULT_COLUMNS, "text"),
        expected,
    )
    retained_ids = {row[0] for row in expected if row[7]}
    assert {12, 20, 30, 40, 61} <= retained_ids and not {
        11,
        60,
        62,
        9001,
    } & retained_ids


def test_query_matches_reference(spark, shop_dir, sample_rows):
    expected = [
        row[:-1] for row in reference_quality_results(sample_rows, QualityRules())
    ]
    assert_rows_equal(queries.quality_verdicts(spark, shop_dir), expected)
