"""Helpers for counting lines across documents by hash and removing selected lines from texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from clicktide.llm.documents import KEY, keyed
from clicktide.llm.expressions import prevent_inlining, indices, let, lines, words
from clicktide.workspace import materialize


def build_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    """Materialize one row per line with ``KEY``, ``site``, ``line_no``, ``line`` and ``n_words``.

    ``line`` is a 64-bit hash of the line's lowercased words, so case and spacing are ignored.
    Blank lines are excluded. The text is dropped, so it is not stored or shuffled downstream.
    """
    return materialize(
        keyed(docs, site)
        .select(*KEY, "site", posexplode(lines(col("text"))).alias("line_no", "text"))
        .withColumn("words", prevent_inlining(words(lower("text"))))
        .withColumns({"line": xxhash64("words"), "n_words": size("words")})
        .filter("n_words > 0")
        .drop("text", "words")
    )


def aggregate_removed_lines(line_hashes: DataFrame) -> DataFrame:
    """Aggregate ``build_line_hashes`` rows into ``line_nos`` and total ``n_words`` per document."""
    return (
        line_hashes.select(*KEY, "line_no", "n_words")
        .distinct()
        .groupBy(*KEY)
        .agg(
            collect_list("line_no").alias("line_nos"), F.sum("n_words").alias("n_words")
        )
    )


def after_removal(removal: Column) -> dict[str, Column]:
    """Return the cleaned ``text`` and removal counts for a row of ``aggregate_removed_lines``."""

    def remove_lines(all_lines: Column) -> Column:
        retained_line_nos = array_except(
            indices(0, size(all_lines)), removal["line_nos"]
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    text = col("text").cast("string")
    return {
        "text": when(removal.isNull(), text).otherwise(let(lines(text), remove_lines)),
        "n_removed_lines": coalesce(array_size(removal["line_nos"]), lit(0)).cast(
            "long"
        ),
        "n_removed_words": coalesce(removal["n_words"], lit(0)),
    }
