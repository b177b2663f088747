"""Pipeline that cleans, deduplicates, decontaminates and tokenizes a corpus of raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the document columns and keep ``n_chars`` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from clicktide.llm import bpe
from clicktide.llm.decontamination import mark_contamination
from clicktide.llm.expressions import quoted_col
from clicktide.llm.line_dedup import remove_widespread_lines
from clicktide.llm.near_dedup import drop_near_duplicates
from clicktide.llm.quality import apply_quality_rules
from clicktide.llm.vocabulary import Vocabulary
from clicktide.sources.tables import read_table
from clicktide.workspace import new_scratch_path, temporary_scratch

# A document consisting mostly of lines shared across sources is treated as a duplicate. Line
# deduplication leaves it intact so that the near-duplicate stage can keep one copy.
MAX_BOILERPLATE_SHARE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return _unpack_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept"), docs
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are duplicated across many sources."""
    cleaned_df = remove_widespread_lines(
        _pack_passthrough_columns(docs), max_removed_share=MAX_BOILERPLATE_SHARE
    )
    return _unpack_passthrough_columns(cleaned_df, docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    marked_df = mark_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(marked_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of its decoded text."""
    vocabulary = Vocabulary.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack every column except ``text`` into an ``others`` struct.

    This prevents operator outputs from overwriting input columns with the same name.
    """
    passthrough = struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", "source", passthrough.alias("others"))


def _unpack_passthrough_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, with updated ``text`` and ``n_chars``.

    ``result_df`` is the output of an operator applied to ``_pack_passthrough_columns(docs)``.
    """
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    )
    return result_df.select(*columns)
