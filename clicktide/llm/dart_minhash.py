"""Weighted word shingles and their DartMinHash signatures.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element's hash
seeds a unit-rate Poisson process of points ("darts") on a weight-by-rank plane. A text covers each
of its elements' planes up to the element's weight. Each covered dart is hashed to one signature
coordinate, which keeps the minimum rank. Two texts then match in a coordinate with probability
equal to their weighted Jaccard similarity. Only the lowest-ranked darts are generated, so a
signature of k coordinates costs O(elements + k log k) instead of O(elements * k).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktide.llm import arrays

_ELEMENT_BITS = 48
MAX_TEXTS = 2 ** (64 - _ELEMENT_BITS)

_FRACTION_BITS = 44
_NO_DART = np.iinfo(np.uint64).max
# CDF of the Poisson distribution with mean 1, scaled to thresholds on a 64-bit hash.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(15)]) * 2.0**64
).astype("u8")


class WeightedSets(NamedTuple):
    """The elements of ``n_texts`` texts, ordered by ``text``, each with a positive weight."""

    n_texts: int
    text: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        return np.bincount(self.text, self.weight, self.n_texts)


def weighted_shingles(texts: pa.Array, width: int, power: float) -> WeightedSets:
    """Hash each text's shingles of ``width`` lowercased words, weighted by ``count ** power``.

    A text shorter than ``width`` words yields one shingle, and a text without words yields none.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} texts can be shingled at once")
    words, n_words = arrays.split_words(pc.utf8_lower(texts))
    offsets = arrays.offsets(n_words + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], n_words)] = arrays.hash_strings(words)
    n_shingles = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
    shingles = arrays.hash_ngrams(padded, width)[
        arrays.concat_ranges(offsets[:-1], n_shingles)
    ]

    mask = np.uint64(2**_ELEMENT_BITS - 1)
    packed = np.sort(
        arrays.parent_indices(n_shingles).astype(np.uint64) << _ELEMENT_BITS
        | shingles & mask
    )
    run_offsets = arrays.run_offsets(packed)
    packed = packed[run_offsets[:-1]]
    weight = np.diff(run_offsets).astype(float) ** power
    return WeightedSets(
        len(texts), (packed >> _ELEMENT_BITS).astype(np.int64), packed & mask, weight
    )


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Compute a signature per text: the minimum dart rank in each of ``n_hashes`` coordinates.

    The planes are divided into unit cells, each with a Poisson-distributed number of darts. Cells
    are processed in rank order, in batches large enough to fill most signatures, until no
    coordinate is empty.
    """
    # A column is the set of cells, across all ranks, for one unit of an element's weight.
    n_columns = np.ceil(sets.weight).astype(np.int64)
    element_idx = arrays.parent_indices(n_columns)
    weight_offset = arrays.concat_ranges(0, n_columns)
    text_idx = sets.text[element_idx]
    width_covered = sets.weight[element_idx] - weight_offset
    seed = arrays.hash_integers(
        sets.element[element_idx]
        + weight_offset.astype(np.uint64) * arrays.GOLDEN_GAMMA
    )

    totals = sets.totals()
    stride = np.ceil(n_hashes * (math.log(n_hashes) + 1) / totals[text_idx]).astype(
        np.int64
    )
    min_ranks = np.full((sets.n_texts, n_hashes), _NO_DART, np.uint64)
    is_incomplete, iteration = totals > 0, 0
    while is_incomplete.any():
        columns = np.flatnonzero(is_incomplete[text_idx])
        rank_offset = arrays.concat_ranges(
            iteration * stride[columns], stride[columns]
        ).astype(np.uint64)
        column_idx = np.repeat(columns, stride[columns])
        cell_seed = arrays.hash_integers(seed[column_idx] + rank_offset)

        n_darts = np.searchsorted(_POISSON_CDF, cell_seed)
        cell_idx = arrays.parent_indices(n_darts)
        dart = arrays.hash_integers(
            cell_seed[cell_idx] + arrays.concat_ranges(0, n_darts).astype(np.uint64)
        )
        column_idx = column_idx[cell_idx]
        rank = (
            rank_offset[cell_idx] << _FRACTION_BITS
            | arrays.hash_integers(dart) >> 64 - _FRACTION_BITS
        )
        rank[dart.astype(np.uint32) >= width_covered[column_idx] * 2**32] = _NO_DART
        coordinate = ((dart >> 32) * n_hashes >> 32).astype(np.int64)
        np.minimum.at(
            min_ranks.ravel(), text_idx[column_idx] * n_hashes + coordinate, rank
        )

        is_incomplete &= (min_ranks == _NO_DART).any(axis=1)
        iteration += 1
    return min_ranks


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each with its band index."""
    hashes = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        hashes = arrays.hash_integers(arrays.hash_integers(hashes) + coordinates)
    return hashes.view(np.int64)
