"""Vectorised 64-bit hashes of words and n-grams, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

SparseVector = tuple[np.ndarray, np.ndarray]
SPARSE_VECTOR = "struct<indices: array<int>, values: array<float>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    """One hash of each word's UTF-8 bytes, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(items: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive items; none if there are fewer items."""
    n_runs = max(len(items) - n + 1, 0)
    hashes = np.full(n_runs, n, np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN_GAMMA + items[offset : offset + n_runs]
    return mix64(hashes)


def unit_vector(hashes: np.ndarray, bits: int) -> SparseVector:
    """Count hashes into ``2 ** bits`` features and give each the square root of its share.

    The vector has length one, so a short text and a long one weigh the same.
    """
    indices, counts = np.unique(
        (hashes >> (64 - bits)).astype(np.int32), return_counts=True
    )
    return indices, np.sqrt(counts / max(len(hashes), 1)).astype(np.float32)
