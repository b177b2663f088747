"""Document keys and helpers for joining operator results back to documents.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Unless documented
otherwise, all operators follow these rules:

* A null text is treated as empty. Texts are never truncated, and invalid UTF-8 bytes are treated
  as the replacement character.
* A null ``doc_id`` sorts last.
* Each input row produces one output row. Duplicate rows count as one document and get the same
  result; rows with the same id but different texts are distinct documents that tie in sort order.
* Other columns pass through. An input column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

KEY = ["id", "digest"]
KEY_SCHEMA = "id long, digest long"

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def non_null_doc_id() -> Column:
    """Return ``doc_id`` with nulls replaced by the maximum id, so that they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def original_id(ordering: Column) -> Column:
    """Invert ``non_null_doc_id``, restoring null ids."""
    return nullif(ordering, lit(_MAX_ID))


def _site_hash(site: str) -> Column:
    return xxhash64(col(site).cast("string"))


def _digest(site: str | None) -> Column:
    return (
        xxhash64(text_or_empty(), _site_hash(site))
        if site
        else xxhash64(text_or_empty())
    )


def keyed(docs: DataFrame, site: str | None = None) -> DataFrame:
    """Select non-null ``KEY`` and ``text`` columns, plus a hash of the ``site`` column if given."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    columns = [non_null_doc_id().alias("id"), _digest(site).alias("digest"), text]
    return docs.select(*columns, *([_site_hash(site).alias("site")] if site else []))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    site: str | None = None,
) -> DataFrame:
    """Left join ``results`` to ``docs`` on ``KEY`` and add the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null for unmatched documents.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    left = docs.withColumn(
        key_col, struct(non_null_doc_id().alias("id"), _digest(site).alias("digest"))
    )
    right = results.select(struct("*").alias(result_col))
    joined = left.join(
        right, [col(key_col)[field] == col(result_col)[field] for field in KEY], "left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )
