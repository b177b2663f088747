"""Helpers for running Arrow functions on bounded chunks of a DataFrame.

One Spark row per word is too expensive for word-level operators. Instead they split documents into
blocks, pre-aggregate within each block, and shuffle one compressed payload per block and bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.llm.arrays import offsets, run_offsets

# Task output: either a dict of columns or a list of rows.
Rows = dict[str, object] | list[dict[str, object]]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def map_blocks(
    df: DataFrame,
    func: Callable[[int, pa.RecordBatch], Iterable[Rows]],
    schema_ddl: str,
    block_bytes: int,
    row_overhead_bytes: int = 64,
) -> DataFrame:
    """Apply ``func(block_id, block)`` to each block of rows. The output must match ``schema_ddl``.

    A block holds at most ``block_bytes`` of ``text`` plus one row, with ``row_overhead_bytes`` added
    to each row's size. Block boundaries depend only on the partition's rows and their order. Block
    ids are unique and store the partition id in their upper 32 bits.
    """
    schema, to_batch = _build_output_converter(df, schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for block_index, parts in groupby(
            _split_into_blocks(batches, block_bytes, row_overhead_bytes), itemgetter(0)
        ):
            block = pa.concat_batches([part for _, part in parts])
            yield from map(to_batch, func(base_id + block_index, block))
        _release_arrow_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str | list[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Rows]],
    schema_ddl: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group's iterator of record batches."""
    schema, to_batch = _build_output_converter(df, schema_ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, func(batches))

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Rows]],
    schema_ddl: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func`` to each pair of groups, which must fit in memory."""
    schema, to_batch = _build_output_converter(left_df, schema_ddl)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        output = pa.Table.from_batches(
            map(to_batch, [[], *func(left_table, right_table)])
        )
        _release_arrow_memory()
        return output

    # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
    right_df = right_df.toDF(*right_df.columns)
    return (
        left_df.groupBy(key)
        .cogroup(right_df.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def _release_arrow_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()


def _build_output_converter(
    df: DataFrame, schema_ddl: str
) -> tuple[StructType, Callable[[Rows], pa.RecordBatch]]:
    limit_arrow_batch_size(df)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_batch(output: Rows) -> pa.RecordBatch:
        if isinstance(output, list):
            return pa.RecordBatch.from_pylist(output, arrow_schema)
        return pa.RecordBatch.from_pydict(output, arrow_schema)

    return schema, to_batch


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, row_overhead_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    total_bytes = 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + row_overhead_bytes
        )
        byte_offsets = total_bytes + offsets(row_sizes)
        block_indices = byte_offsets[:-1] // block_bytes
        total_bytes = byte_offsets[-1]
        for start, stop in pairwise(run_offsets(block_indices).tolist()):
            yield int(block_indices[start]), batch.slice(start, stop - start)
