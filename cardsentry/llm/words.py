"""Compute 64-bit hashes of the words and shingles in UTF-8 text."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_digest

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit xxHash of each word."""
    return np.frombuffer(b"".join(map(xxh64_digest, words)), "<u8")


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` words, in order. Return an empty array if there are too few words."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    return combine_hashes(
        [word_hashes[offset : offset + n_shingles] for offset in range(shingle_size)]
    )


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into a single hash array."""
    combined = hash_arrays[0].astype(np.uint64)
    for hashes in hash_arrays[1:]:
        combined *= _MULTIPLIER
        combined += hashes
    return combined


def sorted_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order, along with their counts."""
    return np.unique(hashes, return_counts=True)
