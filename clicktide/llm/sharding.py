"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard is the set of documents that share a hash prefix. Only buckets over the size limit split on
their next bit, so adding documents never moves any between existing shards.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

from clicktide.llm.documents import non_null_doc_id, unique_column_name, text_or_empty
from clicktide.operators.skew import fits_broadcast, get_shuffle_partitions
from clicktide.workspace import materialize

SHARD_BYTES = 16 * 2**20

_HASH_BITS = 63
# Extra depth for the first directory page, beyond what evenly sized buckets would need.
_SPARE_BITS = 3
_PAGE_BITS = 8


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each document to a ``shard`` that holds at most ``max_bytes`` of UTF-8 text.

    A shard's name is ``s`` followed by its ``shard_depth`` hash bits. Also adds the document's
    ``n_bytes`` and the shard's ``shard_bytes``. The hash covers id and text, so duplicate texts and
    hot sources do not cause skew. A single document, or duplicates of the same row, cannot be
    split: if they exceed the limit they get a dedicated shard, marked ``oversized``.

    Null text counts as zero bytes. See ``documents`` for the handling of ids, duplicates and
    collisions.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_hash = shiftrightunsigned(
        xxhash64(non_null_doc_id(), text_or_empty()), 64 - _HASH_BITS
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    sizes = materialize(docs.select(row_hash.alias("hash"), n_bytes.alias("bytes")))

    hash_col = unique_column_name(docs, "hash")
    df = docs.withColumn(hash_col, row_hash)
    entry_cols = []
    for depth, page in _build_directory_pages(sizes, max_bytes):
        entry_col = unique_column_name(df, f"entry{depth}")
        lookup = page.select(struct("*").alias(entry_col))
        lookup = broadcast(lookup) if fits_broadcast(page) else lookup.hint("merge")
        df = df.join(
            lookup, _hash_prefix(col(hash_col), depth) == col(entry_col)["cell"], "left"
        )
        entry_cols.append(entry_col)

    bucket = coalesce(*entry_cols)
    columns = {
        "n_bytes": n_bytes,
        "shard": concat(lit("s"), lpad(F.bin(bucket["prefix"]), bucket["depth"], "0")),
        "shard_depth": bucket["depth"],
        "shard_bytes": bucket["bytes"],
        "oversized": bucket["bytes"] > max_bytes,
    }
    return df.withColumns(columns).drop(hash_col, *entry_cols)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under the new directory ``path``, and read them back."""
    assigned = assign_shards(docs, max_bytes)
    n_partitions = get_shuffle_partitions(docs)
    # Range-partition the hash space, which balances tasks better than hashing shard names.
    prefix = conv(translate("shard", "s", "0"), 2, 10).cast("double")
    partition_id = (prefix / F.pow(2, "shard_depth") * n_partitions).cast("int")
    assigned.repartitionById(n_partitions, partition_id).write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _hash_prefix(row_hash: Column, depth: int | Column) -> Column:
    return call_function("shiftright", row_hash, lit(_HASH_BITS) - depth)


def _build_directory_pages(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(depth, page)`` pairs mapping each ``cell`` (hash prefix at that depth) to a bucket.

    One page is almost always enough. Cells still over the limit get a deeper page, so that a few
    large documents with similar hashes cannot repeatedly double the whole directory.
    """
    total_bytes, n_docs = sizes.agg(F.sum("bytes"), count("*")).first()
    min_depth = 0
    max_depth = min((total_bytes or 0) // max_bytes, n_docs).bit_length() + _SPARE_BITS
    while True:
        buckets = materialize(_split_buckets(sizes, min_depth, max_depth, max_bytes))
        cells = sequence(
            _hash_prefix(col("low"), max_depth), _hash_prefix(col("high"), max_depth)
        )
        leaf_buckets = buckets.filter(~col("splits"))
        yield max_depth, leaf_buckets.select(
            explode(cells).alias("cell"), "depth", "prefix", "bytes"
        )

        overflowing = buckets.filter(
            col("splits") & (col("depth") == max_depth)
        ).select("prefix")
        if overflowing.isEmpty():
            return
        matches_prefix = _hash_prefix(col("hash"), max_depth) == col("prefix")
        sizes = materialize(sizes.join(overflowing, matches_prefix, "left_semi"))
        min_depth = max_depth + 1
        max_depth = min(max_depth + _PAGE_BITS, _HASH_BITS)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the reachable buckets from ``min_depth`` to ``max_depth``, flagging those that split.

    Rows are aggregated once at ``max_depth``, then rolled up to the shallower depths.
    """
    aggregates = {"bytes": F.sum("bytes"), "low": F.min("low"), "high": F.max("high")}
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    return (
        sizes.select("bytes", col("hash").alias("low"), col("hash").alias("high"))
        .groupBy(_hash_prefix(col("low"), max_depth).alias("cell"))
        .agg(*agg_exprs)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", _hash_prefix(col("low"), col("depth")).alias("prefix"))
        .agg(*agg_exprs)
        .withColumn(
            "reached",
            should_split(*(expr.over(sibling_window) for expr in aggregates.values())),
        )
        .filter(col("reached") | (col("depth") == 0))
        .withColumn("splits", should_split(*map(col, aggregates)))
        .drop("reached")
    )
