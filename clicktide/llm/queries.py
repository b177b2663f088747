"""Queries that run each operator with default parameters on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size, sort_array

from clicktide.llm import bpe, sql
from clicktide.llm.decontamination import mark_contamination
from clicktide.llm.documents import text_or_empty
from clicktide.llm.expressions import prevent_inlining, words
from clicktide.llm.line_dedup import remove_widespread_lines
from clicktide.llm.near_dedup import mark_near_duplicates
from clicktide.llm.quality import apply_quality_rules
from clicktide.llm.sharding import write_shards
from clicktide.llm.substring_dedup import remove_repeated_passages
from clicktide.llm.token_shards import write_token_shards
from clicktide.llm.vocabulary import Vocabulary
from clicktide.sources.tables import read_table
from clicktide.workspace import new_scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, removed boilerplate counts and quality flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


QUALITY_VERDICTS_SQL = f"""
WITH {sql.TEXTS_CTE}, {sql.LINES_CTE},
repeats AS (
    SELECT doc_id, list_unique(flatten(list(places))) AS n
    FROM (FROM {sql.windows(3)} WHERE whole
          QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    GROUP BY doc_id),
judged AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS holders,
           count(DISTINCT content) OVER (PARTITION BY source) AS total,
           holders > 50 OR (holders >= 5 AND 10 * holders > total) AS goes
    FROM lines WHERE len(normal) > 0),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated, count_if(goes) AS cut_lines,
           sum(len(normal)) FILTER (goes) AS cut_words
    FROM judged GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(concat(array_to_string(words, ''))) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines, coalesce(n, 0)::BIGINT AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(cut_words, 0) <= n_words AS kept,
       coalesce(cut_lines, 0)::BIGINT AS n_removed_lines,
       coalesce(cut_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)"""


def texts_without_widespread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    cleaned = remove_widespread_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_lines", "n_removed_words", "text")


TEXTS_WITHOUT_WIDESPREAD_LINES_SQL = f"""
WITH {sql.TEXTS_CTE}, {sql.LINES_CTE},
judged AS (
    SELECT *, len(normal) > 0 AND count(DISTINCT [source]) OVER (PARTITION BY normal) >= 10 AS goes
    FROM lines),
cut AS (
    SELECT doc_id, count_if(goes)::BIGINT AS n_removed_lines,
           sum(if(goes, len(normal), 0))::BIGINT AS n_removed_words,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes) AS rest
    FROM judged GROUP BY doc_id)
SELECT doc_id, n_removed_lines, n_removed_words, if(text IS NULL, NULL, coalesce(rest, '')) AS text
FROM cut JOIN documents USING (doc_id)"""


def document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as size-bounded shards and return their shard assignments."""
    target = target or new_scratch_path(spark, "shards")
    return write_shards(read_documents(spark, data_dir), target).select(
        "doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes", "oversized"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the kept representative."""
    marked = mark_near_duplicates(read_documents(spark, data_dir))
    return marked.select("doc_id", "class_id", "kept")


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE {sql.TEXTS_CTE},
nodes AS (SELECT doc_id, min(doc_id) OVER (PARTITION BY body) AS node FROM texts),
shingles AS MATERIALIZED (
    SELECT node, lower(phrase) AS shingle, count(*) AS weight,
           sum(weight) OVER (PARTITION BY node) AS total
    FROM {sql.windows(5)} JOIN nodes USING (doc_id)
    WHERE node = doc_id GROUP BY node, shingle),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.node, b.node, a.total, b.total
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.total + b.total)),
reached AS (
    SELECT node, node AS other FROM nodes
    UNION SELECT reached.node, links.other FROM reached JOIN links ON reached.other = links.node)
SELECT doc_id, min(other) AS class_id, doc_id = class_id AS kept
FROM nodes JOIN reached USING (node) GROUP BY doc_id"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.withColumn(
        "kept", prevent_inlining(words(text_or_empty()))
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH {sql.TEXTS_CTE},
removed AS (
    SELECT DISTINCT doc_id, unnest(places) AS place
    FROM (FROM {sql.windows(50)} WHERE whole
          QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
staying AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN staying USING (doc_id)"""


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and bytes."""
    vocabulary = Vocabulary.load(ranks)
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return mark_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ranks: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled token shards and return each sequence with its slot."""
    target = target or new_scratch_path(spark, "token-shards")
    return write_token_shards(
        read_documents(spark, data_dir), Vocabulary.load(ranks), target
    )
