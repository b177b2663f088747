"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with SQL functions.

Each key hashes to one 512-bit block and sets one bit in each of the block's eight words. Building
the filter is therefore a bitwise OR aggregation, and a probe is a single lookup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from clicktide.llm.documents import unique_column_name
from clicktide.workspace import materialize

MAX_BYTES = 32 * 2**20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``n_blocks`` blocks; ``blocks`` stores only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        bits_per_key: int = 12,
        max_bytes: int = MAX_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` values in ``df``, which is scanned twice.

        The filter is broadcast, so its bit array is capped at ``max_bytes``. Exceeding that capacity
        raises the false positive rate (0.4% at 12 bits per key) but never causes false negatives.
        """
        target_bytes = min(df.count() * bits_per_key // 8, max_bytes)
        n_blocks = max(target_bytes // _BLOCK_BYTES, 1)
        hashed_df = df.select(xxhash64(key).alias("hash"))
        words = array(*map(bit_or, _bit_masks(col("hash")))).alias("words")
        blocks_df = hashed_df.groupBy(pmod("hash", lit(n_blocks)).alias("number")).agg(
            words
        )
        return cls(materialize(blocks_df), n_blocks)

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false if ``key`` is definitely not in the filter."""
        hash_col = unique_column_name(df, "hash")
        block_col = unique_column_name(df, "block")
        blocks_df = broadcast(self.blocks.select(struct("*").alias(block_col)))
        join_condition = pmod(hash_col, lit(self.n_blocks)) == col(block_col)["number"]
        might_contain = col(block_col).isNotNull()
        for word_index, mask in enumerate(_bit_masks(col(hash_col))):
            might_contain &= col(block_col)["words"][word_index].bitwiseAND(mask) != 0
        joined_df = df.withColumn(hash_col, xxhash64(key)).join(
            blocks_df, join_condition, "left"
        )
        return joined_df.withColumn(output_col, might_contain).drop(hash_col, block_col)


def _bit_masks(key_hash: Column) -> list[Column]:
    second_hash = xxhash64(key_hash)
    bit_positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
