"""A keyed permutation of ``range(size)`` that any task can evaluate independently.

A Feistel network permutes the smallest even number of bits that covers ``size``. Out-of-range
values are permuted again until they are in range, which takes at most four passes on average. This
is cycle-walking, from Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
It is suitable for shuffling, but not for cryptographic use.
"""

import hashlib

import numpy as np

from clicktide.llm.arrays import hash_integers

_NUM_ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map ``indices`` through the permutation for ``key``, or its inverse if ``inverse`` is set."""
    values = np.array(indices, np.uint64)
    if (values >= size).any():
        raise ValueError(f"numbers must be from 0 to {size - 1}")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64(2**half_bits - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
    )

    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (hash_integers(right ^ round_key) & mask)
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
