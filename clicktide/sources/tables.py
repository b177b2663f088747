"""Readers for the shop's Parquet tables, with schema validation on read.

Each table is the file or directory ``<data_dir>/<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from clicktide.schema import (
    CATALOG_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    SHOPPER_SCHEMA,
    conform_to_schema,
)
from clicktide.sources.file_streams import build_batch_options, stream_parquet

HISTORY_TABLE = "interactions"
MESSAGE_TABLE = "topic_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` without schema validation."""
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered events. Rows are typed but not validated or deduplicated."""
    return conform_to_schema(read_table(spark, data_dir, HISTORY_TABLE), HISTORY_SCHEMA)


def stream_history(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the history table, starting with all existing rows."""
    path = table_path(data_dir, HISTORY_TABLE)
    options = build_batch_options(files_per_batch)
    return conform_to_schema(
        stream_parquet(spark, path, spark.read.parquet(path).schema, **options),
        HISTORY_SCHEMA,
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event topic's raw messages, with their partitions, offsets and arrival times."""
    return conform_to_schema(read_table(spark, data_dir, MESSAGE_TABLE), MESSAGE_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item catalog: one row per item, with its category and list price."""
    return conform_to_schema(
        read_table(spark, data_dir, "item_catalog"), CATALOG_SCHEMA
    )


def read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known users. A user may appear in more than one row."""
    return conform_to_schema(read_table(spark, data_dir, "shoppers"), SHOPPER_SCHEMA)
