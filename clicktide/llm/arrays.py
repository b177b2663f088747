"""Vectorised helpers for use inside tasks. Lists of lists are flat arrays with their lengths."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive lists begins, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The ``offsets`` of the runs of rows that are equal in all ``columns``."""
    begins = np.zeros(len(columns[0]) + 1, bool)
    begins[[0, -1]] = True
    for column in columns:
        begins[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key in order, with the ascending indices at which it stands."""
    order = np.argsort(keys, kind="stable")
    for start, stop in pairwise(run_offsets(keys[order]).tolist()):
        yield int(keys[order[start]]), order[start:stop]


def merge_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each group that overlap or touch. Positions are below ``2 ** 32``."""
    base = group.astype(np.int64) << 32
    starts = np.sort(base + start)
    ends = np.sort(base + end)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    starts = starts[opens]
    ends = ends[np.roll(opens, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def pack(values: np.ndarray, level: int = 3) -> bytes:
    """Compress an array. Like bytes of all elements go together, which suits small numbers."""
    planes = np.frombuffer(values.tobytes(), np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), level)


def unpack(packed: bytes, dtype: DTypeLike) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.frombuffer(
        planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings``, none of which is null, and the length of each."""
    strings = strings.cast(pa.large_binary())
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def from_flat_bytes(
    data: np.ndarray, lengths: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(lengths), buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space in all ``texts``, and how many each text has."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return pieces.values.filter(is_word), np.diff(
        offsets(is_word)[pieces.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Each distinct one is hashed once."""
    coded = strings.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` elements from each position on, with zeros after the last."""
    grams = hashes.copy()
    for shift in range(1, width):
        grams *= GOLDEN_GAMMA
        grams[:-shift] += hashes[shift:]
    return hash_integers(grams)
