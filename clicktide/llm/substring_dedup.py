"""Exact substring deduplication using super-k-mer partitioning, as in k-mer counting.

The minimizer of a window of words is its smallest word n-gram under a fixed ordering. Identical
windows have the same minimizer, and adjacent windows usually do too. A run of windows that share a
minimizer (a super-k-mer) is therefore shuffled to that minimizer's bucket as a single string. This
cuts shuffle volume from fifty times the text size to about three times, and lets each bucket be
processed independently.

See Li et al., "Memory Efficient Minimum Substring Partitioning" (2013), and for ordering n-grams by
frequency Chikhi et al., "On the Representation of de Bruijn Graphs" (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    desc,
    flatten,
    lit,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from clicktide.llm import arrays
from clicktide.llm.bloom import BlockedBloomFilter
from clicktide.llm.documents import (
    KEY,
    KEY_SCHEMA,
    keyed,
    non_null_doc_id,
    unique_column_name,
    join_document_results,
)
from clicktide.llm.expressions import (
    SPANS_TYPE,
    WORD_PATTERN,
    total_span_length,
    let,
    empty_if_null,
    union_of_spans,
)
from clicktide.llm.tasks import Rows, map_blocks, map_groups
from clicktide.workspace import materialize

BLOCK_BYTES = 4 * 2**20
WINDOWS_PER_BUCKET = 200_000

_MAX_RUN_LENGTH = 128
# These three settings only affect bucket balance, not the results.
_MAX_COMMON_NGRAMS = 2**18
_MIN_BLOCK_FREQUENCY = 3
_MIN_TOTAL_FREQUENCY = 32

_RUN_DTYPE = np.dtype(
    [("id", "i8"), ("digest", "i8"), ("start", "i4"), ("windows", "i4")]
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    gram: int = 8,
    block_bytes: int = BLOCK_BYTES,
    bucket_windows: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Remove each sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are taken from the input ``text`` and compared word by word, not by hash. Adds
    ``removed_spans`` (zero-based word offsets, end exclusive) and ``n_removed``. Each word is
    removed together with its leading whitespace; the rest of the text is preserved.

    Passages repeated only within one document, or among rows with the same id, are kept. Text that
    is null or shorter than a window is left unchanged. See ``documents`` for other edge cases.
    """
    gram = min(gram, window)
    texts = keyed(docs)
    n_words, common_ngrams = _count_ngrams(texts, gram, block_bytes)
    broadcast_ngrams = docs.sparkSession.sparkContext.broadcast(common_ngrams)
    n_buckets = n_words // bucket_windows + 1

    packed_runs = map_blocks(
        texts,
        lambda _, block: _pack_runs_by_bucket(
            *_super_k_mers(block, window, gram, broadcast_ngrams.value), n_buckets
        ),
        "bucket long, runs binary, strings binary",
        block_bytes,
    )
    spans = map_groups(
        packed_runs,
        "bucket",
        lambda batches: _find_repeated_spans(batches, window),
        f"{KEY_SCHEMA}, start int, end int",
    )
    spans_by_doc = spans.groupBy(*KEY).agg(
        union_of_spans(col("start"), col("end")).alias("spans")
    )
    return _remove_spans(docs, materialize(spans_by_doc))


def _count_ngrams(
    texts: DataFrame, gram: int, block_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the total word count and the hashes of a bounded number of the most common n-grams."""

    def count_block(_: int, block: pa.RecordBatch) -> Iterator[Rows]:
        words, _ = arrays.split_words(block["text"])
        hashes = np.sort(
            arrays.hash_ngrams(arrays.hash_strings(words), gram).view(np.int64)
        )
        bounds = arrays.run_offsets(hashes)
        is_frequent = np.diff(bounds) >= _MIN_BLOCK_FREQUENCY
        yield {
            "gram": hashes[bounds[:-1][is_frequent]],
            "n": np.diff(bounds)[is_frequent],
        }
        yield [{"gram": None, "n": len(words)}]

    top_ngrams = (
        map_blocks(texts.select("text"), count_block, "gram long, n long", block_bytes)
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _MIN_TOTAL_FREQUENCY)
        .orderBy(desc("n"), "gram")
        .limit(_MAX_COMMON_NGRAMS)
        .toArrow()
    )
    return pc.max(top_ngrams["n"]).as_py() or 0, top_ngrams[
        "gram"
    ].drop_null().to_numpy().view(np.uint64)


def _super_k_mers(
    block: pa.RecordBatch, window: int, gram: int, common_ngrams: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the location, text and minimizer of each run of windows that share a minimizer."""
    words, n_words = arrays.split_words(block["text"])
    hashes = arrays.hash_ngrams(arrays.hash_strings(words), gram)
    # Rank common n-grams last, or all windows overlapping a boilerplate line could share a bucket.
    is_common = pc.is_in(hashes, pa.array(common_ngrams)).to_numpy(zero_copy_only=False)
    minima = _sliding_minimum(
        hashes >> 1 | is_common.astype(np.uint64) << 63, window - gram + 1
    )

    n_windows = np.maximum(n_words - window + 1, 0)
    doc_offsets = arrays.offsets(n_words)[:-1]
    doc_idx = arrays.parent_indices(n_windows)
    positions = arrays.concat_ranges(doc_offsets, n_windows)
    minimizers = minima[positions]
    index_in_run = arrays.concat_ranges(
        0, np.diff(arrays.run_offsets(doc_idx, minimizers))
    )
    run_starts = np.flatnonzero(index_in_run % _MAX_RUN_LENGTH == 0)

    runs = np.empty(len(run_starts), _RUN_DTYPE)
    runs["windows"] = np.diff(run_starts, append=len(positions))
    doc_idx = doc_idx[run_starts]
    positions = positions[run_starts]
    runs["start"] = positions - doc_offsets[doc_idx]
    for field in KEY:
        runs[field] = block[field].to_numpy()[doc_idx]

    text_bytes, lengths = arrays.to_flat_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    text_bytes, bounds = text_bytes.tobytes(), arrays.offsets(lengths)
    slices = map(
        slice,
        bounds[positions].tolist(),
        bounds[positions + runs["windows"] + window - 1].tolist(),
    )
    return (
        runs,
        pa.array([text_bytes[span] for span in slices], pa.binary()),
        minimizers[run_starts],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _pack_runs_by_bucket(
    runs: np.ndarray, strings: pa.Array, minimizers: np.ndarray, n_buckets: int
) -> Iterator[Rows]:
    """Pack runs into one row per bucket. Known duplicates omit their text and are bucketed by id."""
    is_duplicate = _is_duplicate_run(runs, strings)
    texts = pc.if_else(is_duplicate, b"", strings).to_numpy(zero_copy_only=False)
    bucket_ids = (
        arrays.hash_integers(
            np.where(is_duplicate, runs["id"].astype(np.uint64), minimizers)
        )
        % n_buckets
    )
    yield [
        {
            "bucket": bucket,
            "runs": arrays.pack(runs[run_idx]),
            "strings": arrays.pack(np.frombuffer(b"\n".join(texts[run_idx]), np.uint8)),
        }
        for bucket, run_idx in arrays.iter_group_indices(bucket_ids)
    ]


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Rows]:
    """Find the duplicate spans in one bucket.

    Duplicate runs are emitted as each batch arrives, so only distinct runs are held in memory.
    """
    runs = np.empty(0, _RUN_DTYPE)
    strings = pa.array([], pa.binary())
    for batch in batches:
        batch_runs = [
            arrays.unpack(packed, _RUN_DTYPE) for packed in batch["runs"].to_pylist()
        ]
        texts = [
            arrays.unpack(packed, np.uint8) for packed in batch["strings"].to_pylist()
        ]
        runs = np.concatenate([runs, *batch_runs])
        strings = pa.concat_arrays([strings, pa.array(b"\n".join(texts).split(b"\n"))])
        is_duplicate = _is_duplicate_run(runs, strings)
        yield _build_span_rows(
            runs[is_duplicate], 0, runs["windows"][is_duplicate] + window - 1
        )
        runs = runs[~is_duplicate]
        strings = strings.filter(~is_duplicate)
    if len(runs):
        run_idx, start = _find_repeated_windows(runs, strings, window)
        run_idx, start, end = arrays.merge_spans(run_idx, start, start + window)
        yield _build_span_rows(runs[run_idx], start, end)


def _find_repeated_windows(
    runs: np.ndarray, strings: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and in-run offset of each window that also occurs under a smaller id."""
    words, n_words = arrays.split_words(strings.view(pa.string()))
    word_ids = words.dictionary_encode().indices.to_numpy()
    run_idx = arrays.parent_indices(runs["windows"])
    start = arrays.concat_ranges(0, runs["windows"])
    positions = arrays.offsets(n_words)[run_idx] + start

    # A window with a unique checksum has no duplicates. Sort the rest by their full contents.
    prefix_sums = np.cumsum(arrays.hash_integers(np.append(0, word_ids)))
    _, checksum_idx, counts = np.unique(
        prefix_sums[positions + window] - prefix_sums[positions],
        return_inverse=True,
        return_counts=True,
    )
    is_candidate = counts[checksum_idx] > 1
    run_idx = run_idx[is_candidate]
    start = start[is_candidate]
    window_bytes = sliding_window_view(word_ids, window)[positions[is_candidate]].view(
        f"V{word_ids.itemsize * window}"
    )
    is_duplicate = _exceeds_group_min(
        np.unique(window_bytes.ravel(), return_inverse=True)[1], runs["id"][run_idx]
    )
    return run_idx[is_duplicate], start[is_duplicate]


def _is_duplicate_run(runs: np.ndarray, strings: pa.Array) -> np.ndarray:
    already_flagged = pc.binary_length(strings).to_numpy() == 0
    return already_flagged | _exceeds_group_min(
        strings.dictionary_encode().indices.to_numpy(), runs["id"]
    )


def _exceeds_group_min(group_idx: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are greater than the minimum id in their group."""
    min_ids = np.full(len(group_idx), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_idx, ids)
    return ids > min_ids[group_idx]


def _build_span_rows(
    runs: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> Rows:
    bounds = {"start": runs["start"] + start, "end": runs["start"] + end}
    return {field: runs[field].copy() for field in KEY} | bounds


def _remove_spans(docs: DataFrame, spans_by_doc: DataFrame) -> DataFrame:
    """Remove the given spans from each document's text.

    Most documents have no spans to remove, so a Bloom filter lets them bypass the shuffle.
    """
    candidate_col = unique_column_name(docs, "suspect")
    probed = BlockedBloomFilter.of(spans_by_doc, col("id")).probe(
        docs, non_null_doc_id(), candidate_col
    )
    unchanged = probed.filter(~col(candidate_col)).withColumns(
        _span_removal_columns(lit(None).cast(SPANS_TYPE))
    )
    cleaned = join_document_results(
        probed.filter(candidate_col),
        spans_by_doc.hint("merge"),
        lambda result: _span_removal_columns(result["spans"]),
    )
    return unchanged.union(cleaned).drop(candidate_col)


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    def concat_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        retained = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(retained), "")

    text = col("text").cast("string")
    tokens = regexp_extract_all(
        text, lit(rf"[\x20\x09-\x0D]*+(?:{WORD_PATTERN}|\z)"), 0
    )
    return {
        "text": when(spans.isNull(), text).otherwise(let(tokens, concat_remaining)),
        "removed_spans": empty_if_null(spans),
        "n_removed": total_span_length(spans),
    }
