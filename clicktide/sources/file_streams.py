"""File sources for Structured Streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktide.files import Folder
from clicktide.operators.codec import EVENT_COLUMNS, decode_events


def build_batch_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that limit the files per micro-batch (no limit if unset)."""
    return {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream files as they arrive in a Parquet directory, or stream a single Parquet file once."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if Folder(spark, parent or ".").holds_file(name):
        # The file source rejects a file path, but accepts a glob that matches only that file.
        path = f"{parent or '.'}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_json_events(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    **options: str,
) -> DataFrame:
    """Stream typed events from JSON Lines message files found recursively under ``folder``."""
    lines = spark.readStream.options(recursiveFileLookup="true", **options).text(folder)
    return decode_events(lines, columns, payload="value")
