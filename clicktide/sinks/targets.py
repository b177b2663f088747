"""Select the storage backend for results from an address."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import SparkSession

from clicktide.sinks.search_index import BulkFiles, SearchIndices
from clicktide.sinks.store import SUPERSEDED_RETENTION, ResultStore

BULK_SCHEME = "bulk:"


def open_store(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    keep_superseded: timedelta = SUPERSEDED_RETENTION,
) -> SearchIndices | ResultStore:
    """Open a search cluster for an ``http(s)://`` address, or a Parquet result store otherwise."""
    if address.startswith(("http://", "https://")):
        return SearchIndices(spark, address, options=options or {})
    return ResultStore(spark, address, keep_superseded=keep_superseded)


def open_target(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    keep_superseded: timedelta = SUPERSEDED_RETENTION,
) -> SearchIndices | ResultStore | BulkFiles:
    """Like ``open_store``, but ``bulk:<folder>`` saves bulk index requests without sending them."""
    if address.startswith(BULK_SCHEME):
        return BulkFiles(spark, address.removeprefix(BULK_SCHEME))
    return open_store(spark, address, options, keep_superseded)
