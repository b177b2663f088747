"""A positional inverted index over a corpus, supporting exact phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and stores a
posting list of positions for each of its terms. Posting lists are bounded by the segment size, even
for frequent terms, and indexing needs no shuffle. A search shuffles only its query terms' postings.

Terms are runs of digits, case-insensitive ASCII letters, and non-ASCII characters.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from clicktide.llm import arrays
from clicktide.llm.documents import KEY, KEY_SCHEMA, keyed
from clicktide.llm.tasks import Rows, map_blocks, map_cogroups
from clicktide.operators.frames import union_all
from clicktide.workspace import materialize

SEGMENT_BYTES = 8 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

_CANDIDATE_BATCH_SIZE = 2**19
# Each row holds either a term's positions, as 32-bit deltas, or the segment's document list.
_INDEX_SCHEMA = """
    segment long, term string, gaps binary,
    documents array<struct<id: long, digest: long, n_words: long>>
"""


def _build_normalization_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[:128] = ord(" ")
    alphanumeric = (string.ascii_letters + string.digits).encode()
    table[list(alphanumeric)] = list(alphanumeric.lower())
    return table


_NORMALIZATION_TABLE = _build_normalization_table()


class PhraseIndex:
    """An inverted index stored at ``path``, built once and reusable across test sets."""

    def __init__(self, spark: SparkSession, path: str):
        reader = spark.read.schema(_INDEX_SCHEMA)
        self._postings = reader.parquet(path).select("segment", "term", "gaps")
        self._segments = reader.parquet(path).select("segment", "documents").dropna()

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of ``docs`` and write the index to the new directory ``path``."""
        index_df = map_blocks(
            keyed(docs), _build_inverted_index, _INDEX_SCHEMA, segment_bytes
        )
        index_df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the ``KEY`` and ``n_words`` of each indexed row."""
        return self._segments.select(inline("documents"))

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of any ``window`` consecutive words from each item's ``text``.

        A shorter item is treated as one window, and an item without words has no matches. A match
        contains the window's words in order with at most ``slop`` intervening words, and is
        ``exact`` if there are none. Matches are merged into spans per item and ``exact`` value.
        Returns ``KEY``, ``item_id``, ``exact``, and each span's ``start`` and ``end`` (zero-based
        word offsets, end exclusive).

        Computes the items' total size, then broadcasts them one block of about ``block_bytes`` at
        a time.
        """
        items = items.select("item_id", col("text").cast("string")).dropna(
            subset="text"
        )
        items = items.distinct()
        n_blocks = (
            items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        ) // block_bytes + 1
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        return union_all(
            self._search_block(items.filter(block_id == i), window, slop)
            for i in range(n_blocks)
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        id_type = items.schema["item_id"].dataType.simpleString()
        query = _parse_items(items.toArrow(), window)
        terms = spark.createDataFrame(pa.table({"term": query["terms"]}))
        broadcast_query = spark.sparkContext.broadcast(query)
        matches = map_cogroups(
            self._postings.join(broadcast(terms), "term", "left_semi"),
            self._segments,
            "segment",
            lambda postings, segment: _search_segment(
                postings, segment, broadcast_query.value, slop
            ),
            f"{KEY_SCHEMA}, item_id {id_type}, exact boolean, start int, end int",
        )
        matches = materialize(matches)
        broadcast_query.unpersist()
        return matches


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, lengths = arrays.to_flat_bytes(texts)
    words, n_words = arrays.split_words(
        arrays.from_flat_bytes(_NORMALIZATION_TABLE[data], lengths)
    )
    return words.dictionary_encode(), n_words


def _document_offsets(n_words: np.ndarray) -> np.ndarray:
    """Return document start offsets within a segment, leaving one unused position between them."""
    return arrays.offsets(n_words + 1)[:-1]


def _build_inverted_index(segment: int, block: pa.RecordBatch) -> Iterator[Rows]:
    terms, n_words = _extract_terms(block["text"])
    term_ids = terms.indices.to_numpy().astype(np.int64)
    counts = np.bincount(term_ids)
    postings = np.sort(
        term_ids << 32 | arrays.concat_ranges(_document_offsets(n_words), n_words)
    )
    positions = postings.astype("<i4")
    list_starts = arrays.offsets(counts)[:-1]
    gaps = positions - np.roll(positions, 1)
    gaps[list_starts] = positions[list_starts]
    yield {
        "segment": np.full(len(counts), segment),
        "term": terms.dictionary,
        "gaps": arrays.from_flat_bytes(gaps, counts * gaps.itemsize, pa.binary()),
        "documents": pa.nulls(len(counts)),
    }
    documents = zip(
        block["id"].to_pylist(), block["digest"].to_pylist(), n_words.tolist()
    )
    yield [{"segment": segment, "documents": list(documents)}]


def _parse_items(items: pa.Table, window: int) -> dict:
    """Tokenize items into a query with distinct ``terms``, ``item_ids`` and ``windows``.

    ``windows`` has one matrix per window length. Each row is an item index followed by term ids.
    """
    terms, n_words = _extract_terms(items["text"].combine_chunks())
    term_ids = terms.indices.to_numpy()
    windows_by_width = defaultdict(list)
    for item_idx, (start, stop) in enumerate(pairwise(arrays.offsets(n_words))):
        if width := min(window, stop - start):
            item_windows = np.lib.stride_tricks.sliding_window_view(
                term_ids[start:stop], width
            )
            windows_by_width[width].append(np.insert(item_windows, 0, item_idx, axis=1))
    return {
        "terms": terms.dictionary,
        "item_ids": items["item_id"].combine_chunks(),
        "windows": [
            np.unique(np.concatenate(parts), axis=0)
            for parts in windows_by_width.values()
        ],
    }


@dataclass(frozen=True)
class _Lists:
    """A segment's posting lists as sorted ``term << 32 | position`` between two sentinels."""

    entries: np.ndarray
    lengths: np.ndarray

    NOWHERE = 2**30

    @classmethod
    def read(cls, postings: pa.Table, terms: pa.Array) -> "_Lists":
        gaps = postings["gaps"].take(
            pc.index_in(terms, postings["term"].combine_chunks())
        )
        data, byte_lengths = arrays.to_flat_bytes(gaps.combine_chunks().fill_null(b""))
        lengths = byte_lengths // 4
        prefix_sums = arrays.offsets(data.view("<i4"))
        positions = prefix_sums[1:] - np.repeat(
            prefix_sums[arrays.offsets(lengths)[:-1]], lengths
        )
        entries = arrays.parent_indices(lengths) << 32 | positions
        return cls(np.concatenate(([-1 << 32], entries, [len(terms) << 32])), lengths)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        list_starts = arrays.offsets(self.lengths)[term_ids] + 1
        return (
            self.entries[arrays.concat_ranges(list_starts, self.lengths[term_ids])]
            & 0xFFFFFFFF
        )

    def nearest(
        self, term_ids: np.ndarray, start: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return each term's first position at or after ``start``, or ``NOWHERE`` if there is none.

        With ``backwards``, return the last position at or before ``start``, or ``-NOWHERE``.
        """
        base = term_ids.astype(np.int64) << 32
        entry_idx = np.searchsorted(self.entries, base + start + backwards) - backwards
        return np.clip(self.entries[entry_idx] - base, -self.NOWHERE, self.NOWHERE)


def _search_segment(
    postings: pa.Table, segment: pa.Table, query: dict, slop: int
) -> Iterator[Rows]:
    if not len(postings):
        return
    posting_lists = _Lists.read(postings, query["terms"])
    documents = segment["documents"][0].values
    doc_offsets = _document_offsets(documents.field("n_words").to_numpy())
    for windows in query["windows"]:
        n_candidates = posting_lists.lengths[windows[:, 1:]].min(axis=1)
        for _, batch_rows in arrays.iter_group_indices(
            np.cumsum(n_candidates) // _CANDIDATE_BATCH_SIZE
        ):
            item_idx = windows[batch_rows, 0]
            term_ids = windows[batch_rows, 1:]
            row, first, last = _find_matches(posting_lists, term_ids, slop)
            same_doc = np.equal(*np.searchsorted(doc_offsets, [first, last], "right"))
            group_key = 2 * item_idx[row] + (last - first + 1 == term_ids.shape[1])
            group_key, start, end = arrays.merge_spans(
                group_key[same_doc], first[same_doc], last[same_doc] + 1
            )
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            yield {field: documents.field(field).take(doc_idx) for field in KEY} | {
                "item_id": query["item_ids"].take(group_key // 2),
                "exact": group_key % 2 == 1,
                "start": start - doc_offsets[doc_idx],
                "end": end - doc_offsets[doc_idx],
            }


def _find_matches(
    posting_lists: _Lists, windows: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``windows`` row index and the first and last positions of each minimal match."""
    width = windows.shape[1]
    by_frequency = np.argsort(posting_lists.lengths[windows], axis=1)
    rarest = windows[np.arange(len(windows)), by_frequency[:, 0]]
    row = arrays.parent_indices(posting_lists.lengths[rarest])
    anchor = posting_lists.positions(rarest)
    for rank in range(1, width):
        offset = by_frequency[row, rank]
        expected = anchor + offset - by_frequency[row, 0]
        in_range = (
            posting_lists.nearest(windows[row, offset], expected - slop)
            <= expected + slop
        )
        row, anchor = row[in_range], anchor[in_range]

    # Scan backward, forward and backward again to enforce term order for any anchor term.
    cursor = anchor
    for offset in reversed(range(width)):
        previous = posting_lists.nearest(
            windows[row, offset], cursor - 1, backwards=True
        )
        cursor = np.where(offset < by_frequency[row, 0], previous, cursor)
    last = cursor - 1
    for offset in range(width):
        last = posting_lists.nearest(windows[row, offset], last + 1)
    first = last + 1
    for offset in reversed(range(width)):
        first = posting_lists.nearest(windows[row, offset], first - 1, backwards=True)
    within_slop = last - first < width + slop
    return row[within_slop], first[within_slop], last[within_slop]
