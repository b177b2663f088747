"""Detect training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    sort_array,
    when,
)

from clicktide.llm.documents import KEY, join_document_results
from clicktide.llm.expressions import total_span_length, union_of_spans
from clicktide.llm.phrase_index import PhraseIndex
from clicktide.operators.frames import union_all
from clicktide.workspace import new_scratch_path


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 2,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Mark where each document contains ``ngram_size`` consecutive words of a ``benchmark`` item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are matched as in ``phrase_index``,
    ignoring ASCII case and punctuation. Pass an ``index`` of ``docs`` to avoid building one. Adds:

    * ``n_words``, plus ``hit_spans`` and ``n_hit`` for the words inside exact matches;
    * ``item_ids``: the items with an exact match, sorted;
    * ``near_item_ids``: the items that match only if up to ``slop`` inserted words are allowed;
    * ``contaminated``: whether the document has any exact match.

    A null document or item text has no words. An item with a null id still matches but is not
    listed, and rows with the same id count as one item. See ``documents`` for other edge cases.
    """
    index = index or PhraseIndex.build(
        docs, new_scratch_path(docs.sparkSession, "index")
    )
    is_exact = col("exact")
    start, end, item_id = (
        when(is_exact, col(name)) for name in ("start", "end", "item_id")
    )
    results = (
        union_all([index.documents(), index.search(benchmark, ngram_size, slop)])
        .groupBy(*KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            union_of_spans(start, end).alias("spans"),
            sort_array(collect_set(item_id)).alias("exact_items"),
            sort_array(collect_set("item_id")).alias("all_items"),
        )
    )
    return join_document_results(
        docs,
        results,
        lambda result: {
            "n_words": result["n_words"],
            "hit_spans": result["spans"],
            "n_hit": total_span_length(result["spans"]),
            "item_ids": result["exact_items"],
            "near_item_ids": array_except(result["all_items"], result["exact_items"]),
            "contaminated": array_size(result["spans"]) > 0,
        },
    )
