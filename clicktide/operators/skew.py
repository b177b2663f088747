"""Skew-resistant joins and window operations.

Aggregations need no special handling, because Spark partially aggregates before the shuffle. Joins
and window functions, however, send all rows for a key to one task. These helpers split hot keys
across tasks and return exactly the same result as the standard operation.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clicktide.functions.measures import zero_if_null
from clicktide.functions.time import SECOND, shift_timestamp, window_index, window_start
from clicktide.workspace import materialize

# Minimum fraction of rows for a key to be considered hot.
HOT_KEY_SHARE = 0.002

# Number of salts per group when skew is not measured. Must be a power of two.
NUM_SALTS = 256

# Hot keys cannot be detected up front on a stream, so every key is salted, with fewer salts.
NUM_STREAM_SALTS = 16

# Keys are counted in this many hash buckets, so skew detection shuffles very little data.
_NUM_BUCKETS = 2**14
# Split hot keys into chunks of a quarter of an average shuffle partition to balance task sizes.
_SPLITS_PER_PARTITION = 4

# Spark compares its broadcast threshold with compressed file sizes; in-memory rows are larger by
# roughly this factor. With the default threshold, a broadcast can therefore use 80 MB.
_COMPRESSION_RATIO = 8
_FIELD_OVERHEAD_BYTES = 16

_SEQUENCE_ROWS_PER_TASK = 100_000
# Hashing and sorting this many narrow rows uses a few hundred MB per task.
_ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(df: DataFrame, row_count: int) -> int:
    """Estimate a task count that keeps all cores busy and caps the narrow rows per task."""
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return max(min_tasks, math.ceil(row_count / _ROWS_PER_TASK))


def _get_broadcast_limit(df: DataFrame) -> int:
    threshold = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return (
        _COMPRESSION_RATIO
        * int(number)
        * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the measured size of ``rows`` suits ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = _get_broadcast_limit(df)
    if limit < 0:
        return False
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    row_bytes = octet_length(row_text) + _FIELD_OVERHEAD_BYTES * len(df.columns)
    return df.agg(zero_if_null(F.sum(row_bytes))).first()[0] <= limit


def _hash_bucket(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).bitwiseAND(_NUM_BUCKETS - 1)


def _get_hot_bucket_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each bucket that needs salting to its salt count (max ``1 / HOT_KEY_SHARE`` entries)."""
    share = col("count") / F.sum("count").over(Window.partitionBy())
    num_salts = ceil(col("share") * get_shuffle_partitions(df) * _SPLITS_PER_PARTITION)
    buckets = (
        df.groupBy(_hash_bucket(keys).alias("bucket"))
        .count()
        .withColumn("share", share)
    )
    hot_buckets = buckets.filter((col("share") >= HOT_KEY_SHARE) & (num_salts > 1))
    return dict(hot_buckets.select("bucket", num_salts).collect())


@dataclass(frozen=True)
class Lookup:
    """A many-to-one fact-to-dimension join strategy, chosen from dimension size and key skew.

    A small enough dimension is broadcast. Otherwise both sides are shuffled: fact rows with a hot
    key are salted by source partition ID, with a salt count proportional to the key's share of
    rows, and only dimension rows in the same hash bucket are replicated. Iterative jobs can measure
    once and reuse the strategy for many joins.
    """

    keys: tuple[str, ...]
    broadcast: bool
    hot_buckets: Mapping[int, int]
    strategy: str = "merge"

    @classmethod
    def shuffled(
        cls, facts: DataFrame, keys: Sequence[str], strategy: str = "merge"
    ) -> "Lookup":
        """Plan a shuffle join for a dimension that grows with the fact table.

        ``strategy`` is a Spark join hint.
        """
        return cls(tuple(keys), False, _get_hot_bucket_salts(facts, keys), strategy)

    @classmethod
    def measure(
        cls, facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
    ) -> "Lookup":
        """Measure the dimension and, if it is too large to broadcast, detect hot fact keys."""
        broadcast = fits_broadcast(dimension)
        hot_buckets = (
            {} if broadcast or facts.isStreaming else _get_hot_bucket_salts(facts, keys)
        )
        return cls(tuple(keys), broadcast, hot_buckets)

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Apply a left or inner join to inputs similar to those that were measured."""
        if self.broadcast:
            return facts.join(F.broadcast(dimension), list(self.keys), how)
        salts = explode(sequence(lit(0), self._salts(facts) - 1))
        # Without the hint, Spark may still broadcast a dimension whose files compress well.
        replicated = dimension.withColumn("_salt", salts).hint(self.strategy)
        return (
            self._salted(facts)
            .join(replicated, [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def arrange(self, facts: DataFrame, num_tasks: int) -> DataFrame:
        """Partition and sort ``facts`` so that, once cached, ``join`` need not repeat either step.

        A shuffle join then runs in at least ``num_tasks`` tasks, whatever its estimated input size.
        """
        if self.broadcast:
            return facts
        keys = [*self.keys, "_salt"]
        return (
            self._salted(facts)
            .repartition(num_tasks, *keys)
            .sortWithinPartitions(*keys)
        )

    def _salts(self, facts: DataFrame) -> Column:
        if facts.isStreaming:
            return lit(NUM_STREAM_SALTS)
        if not self.hot_buckets:
            return lit(1)
        entries = ", ".join(
            f"{bucket}L, {salts}" for bucket, salts in self.hot_buckets.items()
        )
        return coalesce(expr(f"map({entries})")[_hash_bucket(self.keys)], lit(1))

    def _salted(self, facts: DataFrame) -> DataFrame:
        if "_salt" in facts.columns:
            return facts
        return facts.withColumn("_salt", pmod(spark_partition_id(), self._salts(facts)))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join to a dimension that is unique on ``keys``; see ``Lookup``.

    Choosing the strategy scans the inputs an extra time, so materialize expensive inputs first.
    """
    return Lookup.measure(facts, dimension, keys).join(facts, dimension, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Return a superset of the rows whose ``keys`` appear in ``keys_df``, without a shuffle.

    If the key hashes are small enough to broadcast, nearly all unmatched rows are dropped. Pass the
    row count of ``keys_df`` as ``key_count`` if it is known.
    """
    hashes = keys_df.select(xxhash64(*keys).alias("_wanted"))
    if (key_count or hashes.count()) * 2 * _FIELD_OVERHEAD_BYTES > _get_broadcast_limit(
        df
    ):
        return df
    return df.join(F.broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi")


def group_pairs(
    df: DataFrame, key: str, other_key: str, proxy_df: DataFrame, num_tasks: int
) -> GroupedData:
    """Group mostly unique ``(key, other_key)`` pairs across ``num_tasks`` tasks.

    Partial aggregation would only buffer these rows in memory, so they are repartitioned first.
    All pairs for a key go to one task, unless the key is hot in ``proxy_df``, which is cheaper to
    scan. The aggregated result may then include an extra ``_salt`` column.
    """
    partition_cols = [key]
    if hot_buckets := list(_get_hot_bucket_salts(proxy_df, [key])):
        df = df.withColumn(
            "_salt", when(_hash_bucket([key]).isin(hot_buckets), xxhash64(other_key))
        )
        partition_cols.append("_salt")
    return df.repartition(num_tasks, *partition_cols).groupBy(
        *partition_cols, other_key
    )


def with_group_value(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    salt_by: str,
) -> DataFrame:
    """Add ``output_col`` with ``agg_func(value)`` over all rows sharing a non-null ``key``.

    ``agg_func`` must be ``sum``, ``min`` or ``max``. Each group is salted by the ``salt_by`` column
    into at most ``NUM_SALTS`` subgroups; only their partial aggregates are merged in a single task.
    """
    # Unlike ``pmod``, a bitmask is non-nullable, so the join adds no null filter and both sides
    # share a scan.
    salted = df.withColumn("_salt", xxhash64(salt_by).bitwiseAND(NUM_SALTS - 1))
    partial_aggs = salted.groupBy(key, "_salt").agg(agg_func(value).alias(output_col))
    group_aggs = partial_aggs.withColumn(
        output_col, agg_func(col(output_col)).over(Window.partitionBy(key))
    )
    return salted.join(group_aggs, [key, "_salt"]).drop("_salt")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add running sums per non-null ``keys``, including the current row.

    ``order_by`` must have no ties. Rows are range-partitioned into blocks, summed within each
    block, and offset by the total of the group's preceding blocks. Summing 1 gives a row number.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    # Range boundaries are nondeterministic, and both passes below must see the same blocks.
    blocks = materialize(partitioned)

    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = blocks.groupBy("_block", *keys).agg(
        *(F.sum(v).alias(n) for n, v in sums.items())
    )
    offsets = totals.select(
        "_block",
        *keys,
        count("*").over(preceding).alias("_earlier_blocks"),
        struct(*(F.sum(name).over(preceding).alias(name) for name in sums)).alias(
            "_carried"
        ),
    )
    # Only a block's first group can start in an earlier block, so at most one row per block is
    # broadcast.
    offsets = F.broadcast(offsets.filter(col("_earlier_blocks") > 0))

    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (F.sum(value).over(running_window) + zero_if_null(col("_carried")[name])).alias(
            name
        )
        for name, value in sums.items()
    ]
    return blocks.join(offsets, ["_block", *keys], "left").select(
        *df.columns, *running_sums
    )


def with_bounded_window_columns(
    df: DataFrame,
    key: str,
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_width: timedelta,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Add window columns per ``key`` that look at most ``before`` back and ``after`` ahead.

    Each key's rows are split into time blocks of ``block_width``. Rows near a boundary are
    replicated into neighboring blocks so each block can be processed independently.
    ``build_columns`` receives the partitioned window spec and adds the ordering and frame. A block
    runs in one task, so ``df`` must be pre-aggregated to at most a few rows per key and second.
    """
    first_block = window_index(shift_timestamp(time_col, -after), block_width)
    last_block = window_index(shift_timestamp(time_col, before), block_width)
    return (
        df.withColumn("_block", explode(sequence(first_block, last_block)))
        .withColumns(dict(build_columns(Window.partitionBy(key, "_block"))))
        .filter(col("_block") == window_index(time_col, block_width))
        .drop("_block")
    )


def with_preceding_max(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    value: Column,
    lookback: timedelta,
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, covering at least ``lookback``.

    ``order_by`` must start with the time column and have no ties. Rows are partitioned by key and
    second to spread bursts across tasks; only per-second maxima are compared across partitions.
    """
    preceding = Window.unboundedPreceding, -1
    bucketed = df.withColumn("_second", window_start(order_by[0], SECOND))
    per_second_max = with_bounded_window_columns(
        bucketed.groupBy(key, "_second").agg(F.max(value).alias("_own")),
        key,
        "_second",
        lambda w: {
            "_carried": F.max("_own").over(w.orderBy("_second").rowsBetween(*preceding))
        },
        4 * (lookback + SECOND),
        before=lookback + SECOND,
    )
    same_second = (
        Window.partitionBy(key, "_second").orderBy(*order_by).rowsBetween(*preceding)
    )
    preceding_max = greatest(F.max(value).over(same_second), "_carried")
    return bucketed.join(per_second_max, [key, "_second"]).select(
        *df.columns, preceding_max.alias(output_col)
    )


def explode_sequence(df: DataFrame, output_col: str, stop: Column) -> DataFrame:
    """Repeat each row for the numbers 1 to ``stop`` (>= 1), splitting long ranges across tasks."""
    chunk_size = lit(_SEQUENCE_ROWS_PER_TASK)
    chunks = df.withColumn("_first", explode(sequence(lit(1), stop, chunk_size)))
    numbers = sequence("_first", least(col("_first") + chunk_size - 1, stop))
    # An explicit count stops Spark from coalescing partitions that are small before the explode.
    repartitioned = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn(output_col, explode(numbers)).drop("_first")
