"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Split each block of documents into pre-tokens ("words") and dictionary-encode them, producing the
   block's distinct words and a dictionary index for each position.
2. Shuffle the words by hash, so copies from all blocks land in one bucket and are encoded once.
3. Join the token ids back to each block's positions and restore the original order.

Even the most frequent word is shuffled only once per block, and positions are never partitioned by
word, so no word becomes a hot key.
"""

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
)

from clicktide.llm import arrays
from clicktide.llm.documents import KEY, keyed, original_id
from clicktide.llm.tasks import (
    Rows,
    limit_arrow_batch_size,
    map_blocks,
    map_cogroups,
    map_groups,
)
from clicktide.llm.vocabulary import Vocabulary
from clicktide.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20

_BUCKETS_PER_PARTITION = 3
# Distinct words grow far more slowly than the text, so more buckets would only shrink each record.
_MAX_BUCKETS = 2**14
_GOLDEN_SECTION = 0.618
_DOCUMENT_DTYPE = np.dtype([("id", "i8"), ("words", "i8")])
# The shuffle key is the block id for position records and -1 - bucket for word records.
_SHUFFLE_RECORD_SCHEMA = """
    key long,
    words struct<block: long, lengths: binary, bytes: binary>,
    positions struct<documents: binary, word_numbers: binary, buckets: binary>
"""


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching tiktoken's ``encode_ordinary``.

    Each input row produces one output row, even if its id is null or duplicated. Other columns are
    dropped. Null or empty text produces no ids, and special tokens are encoded as ordinary text.
    """
    sc = docs.sparkSession.sparkContext
    partitions = get_shuffle_partitions(docs)
    pattern = vocabulary.pattern
    num_buckets = min(partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    unknown_chars_bc = sc.broadcast(_chars_unknown_to_tiktoken())
    encoder_bc = sc.broadcast(vocabulary.encoder(pattern="(?s).+"))

    # Sort so that a partition recomputed after executor loss produces the same blocks.
    shuffled_df = map_blocks(
        keyed(docs).sortWithinPartitions(*KEY),
        lambda block_id, block: _split_block_into_buckets(
            block_id, block, pattern, unknown_chars_bc.value, num_buckets
        ),
        _SHUFFLE_RECORD_SCHEMA,
        block_bytes,
    ).transform(_repartition_evenly, partitions)
    # Spark can't push a partition id filter below a shuffle, so both branches reuse this exchange.
    key = when(spark_partition_id() >= 0, col("key"))
    group_cols = ["task", "key"]
    encoded_words_df = map_groups(
        shuffled_df.filter(key < 0),
        group_cols,
        lambda batches: _encode_words(batches, encoder_bc.value),
        "key long, bucket long, lengths binary, ids binary",
    ).transform(_repartition_evenly, partitions)
    encoded_df = map_cogroups(
        shuffled_df.filter(key >= 0),
        encoded_words_df,
        group_cols,
        _reassemble_documents,
        "id long, ids array<int>",
    )
    return encoded_df.select(original_id(col("id")).alias("doc_id"), "ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing it if it exists.

    The token-to-bytes lookup table is broadcast and hash-joined to the ids in place, which preserves
    their order without a shuffle. The result is null if ``ids`` is null or has a null or unknown id.
    """
    limit_arrow_batch_size(encoded)
    ranks = vocabulary.ranks
    lookup_bc = encoded.sparkSession.sparkContext.broadcast(
        pa.record_batch(
            {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        tokens = lookup_bc.value["bytes"].take(
            pc.index_in(ids.values, lookup_bc.value["id"])
        )
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    return encoded.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


def _repartition_evenly(parcels: DataFrame, partitions: int) -> DataFrame:
    """Repartition round-robin by ``key``. With few keys per task, hashing would cause skew."""
    key = col("key")
    source_partition = shiftright(key, 32)
    block_index = key.bitwiseAND(2**32 - 1)
    slot = when(key < 0, key).otherwise(
        source_partition + block_index * int(partitions * _GOLDEN_SECTION)
    )
    target_partition = pmod(slot, lit(partitions)).cast("int")
    return parcels.withColumn("task", target_partition).repartitionById(
        partitions, "task"
    )


@cache
def _chars_unknown_to_tiktoken() -> frozenset[str]:
    """Return the letters and digits known to ``regex`` but not to tiktoken's older Unicode tables."""
    alphanumeric = r"[\p{L}\p{N}]"
    regex_chars = regex.findall(alphanumeric, "".join(map(chr, range(0x110000))))
    encoder = Vocabulary(
        {bytes([byte]): byte for byte in range(256)}, alphanumeric
    ).encoder()
    return frozenset(regex_chars).difference(
        bytes(encoder.encode_ordinary("".join(regex_chars))).decode()
    )


def _pre_tokenize(
    texts: list[str], pattern: str, unknown_chars: frozenset[str]
) -> Iterator[list[str]]:
    splitter = regex.compile(pattern)
    for text in texts:
        if not splitter.groups and (text.isascii() or unknown_chars.isdisjoint(text)):
            yield splitter.findall(text, concurrent=False)
        else:
            replacements = {
                ord(char): "\ufffd" for char in unknown_chars.intersection(text)
            }
            matches = splitter.finditer(text.translate(replacements))
            yield [text[match.start() : match.end()] for match in matches]


def _split_block_into_buckets(
    block_id: int,
    block: pa.RecordBatch,
    pattern: str,
    unknown_chars: frozenset[str],
    num_buckets: int,
) -> Iterator[Rows]:
    """Yield a block's position record and one record of distinct words per hash bucket."""
    pre_tokenized = _pre_tokenize(block["text"].to_pylist(), pattern, unknown_chars)
    words = [pa.array(doc_words, pa.string()) for doc_words in pre_tokenized]
    dict_encoded = pa.concat_arrays(words).dictionary_encode()
    bucket_ids = (arrays.hash_strings(dict_encoded.dictionary) % num_buckets).astype(
        np.int32
    )
    documents = np.array(
        list(zip(block["id"].to_pylist(), map(len, words))), _DOCUMENT_DTYPE
    )
    positions = documents, dict_encoded.indices.to_numpy(), bucket_ids
    records = [{"key": block_id, "positions": tuple(map(arrays.pack, positions))}]
    for bucket, word_indices in arrays.iter_group_indices(bucket_ids):
        data, lengths = arrays.to_flat_bytes(dict_encoded.dictionary.take(word_indices))
        packed = block_id, arrays.pack(lengths.astype(np.int32)), arrays.pack(data)
        records.append({"key": -1 - bucket, "words": packed})
    yield records


def _encode_words(
    batches: Iterator[pa.RecordBatch], encoder: tiktoken.Encoding
) -> Iterator[Rows]:
    """Encode one bucket's words, yielding each record's token ids keyed by its source block."""
    encode_word = cache(lambda word: tuple(encoder.encode_ordinary(word)))

    def encode_record(record: dict) -> dict:
        payload = record["words"]
        words = arrays.from_flat_bytes(
            arrays.unpack(payload["bytes"], np.uint8),
            arrays.unpack(payload["lengths"], np.int32),
        )
        ids = list(map(encode_word, words.to_numpy(zero_copy_only=False)))
        return {
            "key": payload["block"],
            "bucket": -1 - record["key"],
            "lengths": arrays.pack(np.fromiter(map(len, ids), np.int32)),
            "ids": arrays.pack(np.fromiter(chain.from_iterable(ids), np.int32)),
        }

    for batch in batches:
        yield [encode_record(record) for record in batch.to_pylist()]


def _reassemble_documents(block: pa.Table, answers: pa.Table) -> Iterator[Rows]:
    (positions,) = block["positions"].to_pylist()
    documents = arrays.unpack(positions["documents"], _DOCUMENT_DTYPE)
    answers = answers.sort_by("bucket")
    lengths, ids = (
        np.frombuffer(
            b"".join(arrays.unpack(part, np.int32) for part in parts), np.int32
        )
        for parts in (answers["lengths"].to_pylist(), answers["ids"].to_pylist())
    )
    # The encoded words are ordered by bucket, then by their index in the block's dictionary.
    inverse_permutation = np.argsort(
        np.argsort(arrays.unpack(positions["buckets"], np.int32), kind="stable")
    )
    ids_by_position = pa.ListArray.from_arrays(arrays.offsets(lengths), ids).take(
        inverse_permutation[arrays.unpack(positions["word_numbers"], np.int32)]
    )
    document_offsets = ids_by_position.offsets.take(arrays.offsets(documents["words"]))
    ids_by_document = pa.ListArray.from_arrays(document_offsets, ids_by_position.values)
    yield {"id": documents["id"].copy(), "ids": ids_by_document}
