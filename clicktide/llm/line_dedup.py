"""Remove boilerplate lines that occur on many sites, such as cookie notices and licence footers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
)

from clicktide.llm.documents import KEY, join_document_results
from clicktide.llm.lines import (
    after_removal,
    build_line_hashes,
    aggregate_removed_lines,
)
from clicktide.operators.skew import join_dimension
from clicktide.workspace import materialize

# Skip the exact count only if the estimate is this many standard errors away from the threshold.
_STANDARD_ERRORS = 8


def remove_widespread_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    max_removed_share: float = 1.0,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    Adds ``n_removed_lines`` and ``n_removed_words``. Line matching ignores case and spacing, and
    blank lines are always kept.

    A document that would lose more than ``max_removed_share`` of its words is left unchanged. Set
    this below 1 if documents are deduplicated downstream, so that a text copied to many sites is
    retained once instead of being removed everywhere.

    Rows with a null ``site`` count as one site. Null or empty texts are unchanged. See
    ``documents`` for the handling of ids, duplicate rows and column name collisions.
    """
    line_hashes = build_line_hashes(docs, site)
    cross_site_lines = find_cross_site_lines(line_hashes, min_sites, sketch_bits)
    removals = aggregate_removed_lines(
        join_dimension(line_hashes, cross_site_lines, ["line"], "inner")
    )
    if max_removed_share < 1:
        word_counts = aggregate_removed_lines(line_hashes).select(
            *KEY, col("n_words").alias("all_words")
        )
        within_limit = col("n_words") <= max_removed_share * col("all_words")
        removals = removals.join(word_counts, KEY).filter(within_limit)
    return join_document_results(docs, removals, after_removal, site)


def find_cross_site_lines(
    line_hashes: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct values of ``site``.

    Each task aggregates the sites per line into HyperLogLog sketches of ``2 ** sketch_bits``
    registers, so a line on millions of sites costs one small sketch per task. Only lines whose
    merged estimate is near the threshold have their sites shuffled and counted exactly.
    """
    margin = 1 + _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    estimate = col("estimate")
    candidates = materialize(
        line_hashes.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"))
        .filter(estimate >= min_sites / margin - 1)
    )
    above_margin = estimate > min_sites * margin
    confirmed = (
        join_dimension(
            line_hashes,
            candidates.filter(~above_margin).select("line"),
            ["line"],
            "inner",
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return materialize(
        candidates.filter(above_margin).select("line").union(confirmed.select("line"))
    )
