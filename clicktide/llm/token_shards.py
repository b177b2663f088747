"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenized, terminated with an end token and concatenated in id order. The stream is
split into fixed-length sequences, and ``feistel.permute`` assigns each a slot (its position in
training order). A shard stores a range of slots at a fixed stride, so a trainer can read the files
sequentially and resume at any slot by computing its offset. The output is deterministic for the
given documents and key, regardless of partitioning.

A complete output directory contains ``shard-*.bin``, the Parquet table ``sequences`` and
``manifest.json``, which is written last. Tasks access this directory and ``spark.checkpoint.dir``
through ``pyarrow.fs``.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from pathlib import Path
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from clicktide.files import Folder
from clicktide.llm import arrays
from clicktide.llm.documents import KEY, KEY_SCHEMA, keyed, original_id
from clicktide.llm.feistel import permute
from clicktide.llm.tasks import Rows, map_blocks, map_groups
from clicktide.llm.vocabulary import Vocabulary
from clicktide.operators.skew import get_shuffle_partitions, with_running_sums
from clicktide.workspace import new_scratch_path, temporary_scratch

MANIFEST = "manifest.json"
SEQUENCES = "sequences"

_BLOCK_BYTES = 2 * 2**20
# Lower compression levels miss the short repeats typical of token data.
_ZSTD_LEVEL = 6
# A chunk is the part of a document that falls within a single sequence.
_CHUNK_DTYPE = np.dtype([("slot", "i8"), ("id", "i8"), ("at", "i4"), ("length", "i4")])


@dataclass(frozen=True)
class Layout:
    """Shard layout stored in the manifest, sufficient to locate any slot."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def load(cls, path: str) -> "Layout":
        fs, file_path = _resolve_filesystem(f"{path}/{MANIFEST}")
        with fs.open_input_stream(file_path) as manifest:
            return cls(**json.loads(manifest.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Write token shards to the new or empty directory ``path`` and return the sequence index.

    The index lists each sequence's ``slot``, ``sequence`` number in the stream, ``shard``,
    ``byte_offset``, ``n_tokens``, ``doc_ids`` and ``sha256`` checksum. Only the last sequence in the
    stream can be short; it is padded with the end token, the vocabulary's first unused id.

    Rows are not deduplicated, and null or empty text produces only the end token. Null ids sort
    last, and ties on id are broken by text hash. Other columns are ignored. Empty input produces a
    manifest and no shards.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, path)
    if output_dir.glob("*"):
        raise FileExistsError(f"{path} is not empty")
    path = output_dir.qualified_path
    end_id = vocabulary.first_free_id
    dtype = "<u2" if end_id < 2**16 else "<u4"
    with temporary_scratch(spark):
        # Stage the tokens on disk because the permutation needs the total token count up front.
        staged_df = _stage(docs, vocabulary, dtype)
        total_tokens = staged_df.agg(F.sum("n_tokens")).first()[0] or 0
        layout = Layout(
            total_tokens, sequence_length, sequences_per_shard, dtype, end_id, key
        )
        _shuffle_into_shards(staged_df, layout, path).write.parquet(
            f"{path}/{SEQUENCES}"
        )
    _write_file_atomically(
        f"{path}/{MANIFEST}", json.dumps(asdict(layout), indent=2).encode()
    )
    return spark.read.parquet(f"{path}/{SEQUENCES}")


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences in slot order, starting at ``first_slot``. Does not require Spark."""
    layout = Layout.load(path)
    for shard in range(first_slot // layout.sequences_per_shard, layout.n_shards):
        slots = layout.slots(shard)
        n_skipped = max(first_slot - slots.start, 0)
        fs, file_path = _resolve_filesystem(f"{path}/{shard_name(shard)}")
        with fs.open_input_file(file_path) as file:
            data = file.read_at(
                len(slots[n_skipped:]) * layout.stride, n_skipped * layout.stride
            )
        yield from np.frombuffer(data, layout.dtype).reshape(-1, layout.sequence_length)


def _stage(docs: DataFrame, vocabulary: Vocabulary, dtype: str) -> DataFrame:
    """Stage tokens in Parquet and return each document's ``KEY``, ``n_tokens``, ``file`` and ``row``."""
    spark = docs.sparkSession
    end_id = vocabulary.first_free_id
    encoder = spark.sparkContext.broadcast(vocabulary.encoder())

    def tokenize(_: int, block: pa.RecordBatch) -> Iterator[Rows]:
        texts = block["text"].to_pylist()
        encoded = (
            encoder.value.encode_to_numpy(text, disallowed_special=()) for text in texts
        )
        token_ids = [np.append(ids, end_id).astype(dtype) for ids in encoded]
        token_cols = {
            "n_tokens": list(map(len, token_ids)),
            "tokens": [ids.tobytes() for ids in token_ids],
        }
        yield {name: block[name] for name in KEY} | token_cols

    staging_path = new_scratch_path(spark, "tokens")
    schema_ddl = f"{KEY_SCHEMA}, n_tokens long, tokens binary"
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": _ZSTD_LEVEL,
    }
    tokenized_df = map_blocks(keyed(docs), tokenize, schema_ddl, _BLOCK_BYTES)
    tokenized_df.write.options(**options).parquet(staging_path)
    location_exprs = "_metadata.file_path as file", "_metadata.row_index as row"
    return (
        spark.read.schema(schema_ddl)
        .parquet(staging_path)
        .selectExpr(*KEY, "n_tokens", *location_exprs)
    )


def _shuffle_into_shards(staged_df: DataFrame, layout: Layout, path: str) -> DataFrame:
    """Shuffle the staged tokens into shard files and return the sequence index.

    Only token counts are sorted. The resulting offsets are grouped by staged file, so the tokens
    themselves are shuffled just once.
    """
    sort_cols = [col(name) for name in (*KEY, "file", "row")]
    payloads_df = map_groups(
        with_running_sums(staged_df, [], sort_cols, {"end": col("n_tokens")}),
        "file",
        lambda batches: _pack_chunks_by_shard(pa.concat_batches(list(batches)), layout),
        "shard int, pieces binary, tokens binary",
    )
    # Slots are contiguous, so shards can be partitioned evenly without sampling for range bounds.
    n_partitions = min(max(layout.n_shards, 1), get_shuffle_partitions(staged_df))
    return map_groups(
        payloads_df.repartitionById(n_partitions, "shard"),
        "shard",
        lambda batches: _write_shard(batches, layout, path),
        """slot long, sequence long, shard int, byte_offset long, n_tokens int,
        doc_ids array<long>, sha256 string""",
    ).withColumn("doc_ids", transform("doc_ids", original_id))


def _pack_chunks_by_shard(documents: pa.RecordBatch, layout: Layout) -> Iterator[Rows]:
    """Split one staged file's tokens into chunks and pack them by destination shard."""
    documents = documents.sort_by("row")
    fs, file_path = _resolve_filesystem(unquote(documents["file"][0].as_py()))
    with pq.ParquetFile(file_path, filesystem=fs, buffer_size=_BLOCK_BYTES) as file:
        for batch in file.iter_batches(1024, columns=["tokens"], use_threads=False):
            chunks = _split_into_chunks(documents.slice(0, len(batch)), layout)
            documents = documents.slice(len(batch))
            chunk_sizes = chunks["length"] * np.dtype(layout.dtype).itemsize
            token_bytes, _ = arrays.to_flat_bytes(batch["tokens"])
            tokens = arrays.from_flat_bytes(token_bytes, chunk_sizes, pa.binary())
            yield [
                {
                    "shard": shard,
                    "pieces": arrays.pack(chunks[indices]),
                    "tokens": arrays.pack(
                        arrays.to_flat_bytes(tokens.take(indices))[0], _ZSTD_LEVEL
                    ),
                }
                for shard, indices in arrays.iter_group_indices(
                    chunks["slot"] // layout.sequences_per_shard
                )
            ]


def _split_into_chunks(documents: pa.RecordBatch, layout: Layout) -> np.ndarray:
    seq_len = layout.sequence_length
    ends = documents["end"].to_numpy()
    starts = ends - documents["n_tokens"].to_numpy()
    n_chunks = (ends - 1) // seq_len - starts // seq_len + 1
    doc_indices = arrays.parent_indices(n_chunks)
    seq_indices = arrays.concat_ranges(starts // seq_len, n_chunks)
    chunks = np.empty(len(doc_indices), _CHUNK_DTYPE)
    chunks["slot"] = permute(seq_indices, layout.n_sequences, layout.key)
    chunks["id"] = documents["id"].to_numpy()[doc_indices]
    chunks["at"] = np.maximum(starts[doc_indices] - seq_indices * seq_len, 0)
    chunks["length"] = (
        np.minimum(ends[doc_indices] - seq_indices * seq_len, seq_len) - chunks["at"]
    )
    return chunks


def _write_shard(
    batches: Iterator[pa.RecordBatch], layout: Layout, path: str
) -> Iterator[Rows]:
    payloads = (payload for batch in batches for payload in batch.to_pylist())
    first_payload = next(payloads)
    slots = np.array(layout.slots(first_payload["shard"]))
    seq_len = layout.sequence_length
    sequences = np.full((len(slots), seq_len), layout.end_id, layout.dtype)
    chunk_arrays = []
    for payload in chain([first_payload], payloads):
        chunks = arrays.unpack(payload["pieces"], _CHUNK_DTYPE)
        starts = (chunks["slot"] - slots[0]) * seq_len + chunks["at"]
        token_indices = arrays.concat_ranges(starts, chunks["length"])
        sequences.ravel()[token_indices] = arrays.unpack(
            payload["tokens"], np.uint8
        ).view(layout.dtype)
        chunk_arrays.append(chunks)
    _write_file_atomically(
        f"{path}/{shard_name(first_payload['shard'])}", sequences.data
    )

    chunks = np.sort(np.concatenate(chunk_arrays), order=["slot", "at"])
    slot_offsets = arrays.run_offsets(chunks["slot"])
    yield {
        "slot": slots,
        "sequence": permute(slots, layout.n_sequences, layout.key, inverse=True),
        "shard": np.full(len(slots), first_payload["shard"]),
        "byte_offset": (slots - slots[0]) * layout.stride,
        "n_tokens": np.add.reduceat(chunks["length"], slot_offsets[:-1]),
        "doc_ids": pa.ListArray.from_arrays(slot_offsets, chunks["id"].copy()),
        "sha256": [hashlib.sha256(sequence).hexdigest() for sequence in sequences],
    }


def _write_file_atomically(path: str, data: bytes | memoryview) -> None:
    """Write a file atomically. Skip it if it exists, since task retries produce identical bytes."""
    fs, file_path = _resolve_filesystem(path)
    if fs.get_file_info(file_path).type == FileType.NotFound:
        parent_dir = file_path.rpartition("/")[0]
        fs.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp_path) as file:
            file.write(data)
        fs.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    if not re.match(r"\w+:/", path):
        path = f"file:{Path(path).absolute()}"
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
