"""Quality rules based on per-document text metrics and per-host line frequencies."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    count_distinct,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
)

from clicktide.llm.documents import (
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from clicktide.llm.expressions import (
    WORD_PATTERN,
    prevent_inlining,
    indices,
    let,
    lines,
    words,
)
from clicktide.llm.lines import (
    after_removal,
    build_line_hashes,
    aggregate_removed_lines,
)
from clicktide.operators.skew import join_dimension
from clicktide.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``apply_quality_rules``.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    documents, or in more than ``max_line_share`` of them and at least ``min_line_documents``. A
    document is rejected if more than ``max_removed_share`` of its words are in boilerplate lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 50
    max_line_share: float = 0.1
    min_line_documents: int = 5
    max_removed_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag passing documents as ``kept``.

    Adds the columns of ``with_text_metrics``, computed on the input text, and:

    * ``base_failed``: the text has too few words, or too many words in repeated trigrams;
    * ``n_removed_lines`` and ``n_removed_words``: the amount of boilerplate removed;
    * ``kept``: the document passes the base rules and does not exceed ``max_removed_share``.

    Exact duplicates within a host count as one document, so heavily duplicated text is left for
    deduplication instead of being removed as boilerplate. Rows with a null ``host`` form one group.
    Null or empty text has no words, is left unchanged and fails the base rules. See ``documents``
    for the handling of ids, duplicates and collisions.
    """
    line_hashes = build_line_hashes(docs, host)
    boilerplate = join_dimension(
        line_hashes,
        _find_boilerplate_lines(line_hashes, rules),
        ["site", "line"],
        "inner",
    )
    cleaned = join_document_results(
        with_text_metrics(docs),
        aggregate_removed_lines(boilerplate),
        after_removal,
        host,
    )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = col("n_removed_words") > rules.max_removed_share * n_words
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
    )


def _find_boilerplate_lines(line_hashes: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``site`` and ``line`` pairs that exceed the document frequency thresholds."""
    doc_count = col("documents")
    exceeds_max_docs = doc_count > rules.max_line_documents
    frequent_lines = materialize(
        line_hashes.groupBy("site", "line")
        .agg(count_distinct("digest").alias("documents"))
        .filter(exceeds_max_docs | (doc_count >= rules.min_line_documents))
    )
    host_totals = materialize(
        line_hashes.groupBy("site").agg(count_distinct("digest").alias("total"))
    )
    return materialize(
        join_dimension(frequent_lines, host_totals, ["site"])
        .filter(exceeds_max_docs | (doc_count > rules.max_line_share * col("total")))
        .select("site", "line")
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add five exact text metrics to each document, without a shuffle.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by trigrams that occur at least twice).
    """
    text = text_or_empty()
    words_col, windows_col, metrics_col = (
        unique_column_name(docs, name) for name in ("words", "windows", "counts")
    )
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_words_in_repeats(col(windows_col)),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return (
        docs.withColumn(words_col, prevent_inlining(words(text)))
        .withColumn(windows_col, prevent_inlining(_sorted_windows(col(words_col))))
        .withColumn(metrics_col, prevent_inlining(metrics_struct))
        .withColumns({name: col(metrics_col)[name] for name in metrics})
        .drop(words_col, windows_col, metrics_col)
    )


def _sorted_windows(word_array: Column) -> Column:
    """Return each window's words and ``start`` offset, sorted so that duplicates are adjacent."""
    n_windows = greatest(size(word_array) - (_WINDOW - 1), lit(0))
    shifted = [
        F.slice(word_array, i + 1, n_windows).alias(f"word{i}") for i in range(_WINDOW)
    ]
    return sort_array(arrays_zip(*shifted, indices(0, n_windows).alias("start")))


def _count_words_in_repeats(windows: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        # Adjacent windows most often differ in their last word, so compare that first.
        is_equal = lit(True)
        for field in (f"word{n}" for n in reversed(range(_WINDOW))):
            is_equal &= windows[i][field] == windows[i - 1][field]
        return is_equal

    def get_word_positions(i: Column) -> Column:
        return array(
            *(windows[j]["start"] + n for j in (i - 1, i) for n in range(_WINDOW))
        )

    duplicate_indices = F.filter(indices(1, size(windows)), equals_previous)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
