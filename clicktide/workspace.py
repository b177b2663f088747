"""Scratch storage shared by all executors, and helpers to materialize and cache DataFrames."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clicktide.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process. On a
    cluster the setting is required, because executors could not see each other's local files.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="clicktide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    folder = Folder(
        spark,
        f"{get_shared_folder(spark)}/clicktide-{spark.sparkContext.applicationId}",
    )
    path = folder / folder.new_name(purpose)
    _temporary_paths.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and materialized tables created in this context."""
    paths: list[str] = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            _delete_scratch_folder(spark, path)


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    parent_dir, _, name = path.rpartition("/")
    Folder(spark, parent_dir).discard(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing any materialized ``tables``. They must not be read afterwards."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            _delete_scratch_folder(table.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context, without truncating the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def counted(rows: DataFrame, count: int | None = None) -> Iterator[int]:
    """Cache ``rows`` for the duration of the context and yield the row count.

    If ``count`` is provided, yield it without caching or counting.
    """
    if count is not None:
        yield count
        return
    with cached(rows):
        yield rows.count()
