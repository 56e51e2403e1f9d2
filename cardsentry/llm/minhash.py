"""Shingling, tensored MinHash sketches, and exact Jaccard comparison of a bounded number of shingle sets.

Standard LSH banding needs separate hash functions for every table. Tensoring (Andoni and Indyk, SODA 2006) computes
a few small collections of MinHash values and builds one table per pair of collections. By default, 28 collections of
4 give 378 tables with 8 values per key, using 112 hash functions instead of 3,024.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_128_digest

from cardsentry.functions.draws import DEFAULT_SEED
from cardsentry.llm.words import (
    combine_hashes,
    hash_shingles,
    hash_words,
    sorted_counts,
)

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration and operations for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_collections: int = 28
    collection_size: int = 4
    seed: int = DEFAULT_SEED

    def miss_chance(self, similarity: float) -> float:
        """Return the LSH false negative probability at ``similarity``: 8 in a million at the default threshold."""
        match_prob = float(similarity) ** self.collection_size
        return (1 - match_prob) ** (self.n_collections - 1) * (
            1 + (self.n_collections - 1) * match_prob
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a text, after lowercasing ASCII letters.

        A text with too few words for a full shingle produces a single shorter one.
        """
        word_hashes = hash_words(text.lower().split())
        return sorted_counts(
            hash_shingles(
                word_hashes, max(1, min(self.shingle_words, len(word_hashes)))
            )
        )[0]

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, 128-bit fingerprint and per-collection keys, or ``(0, None, None)`` if empty."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        batch_starts = range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE)
        signature = np.min(
            [
                (self._multipliers * odd_hashes[i : i + _SHINGLE_BATCH_SIZE]).min(1)
                for i in batch_starts
            ],
            axis=0,
        )
        keys = combine_hashes(
            [
                np.arange(self.n_collections),
                *signature.reshape(self.collection_size, -1),
            ]
        )
        return len(shingles), xxh3_128_digest(shingles), keys.view(np.int64)

    def is_reached(self, overlap, total_size):
        """Check the Jaccard threshold given two sets' intersection size and summed sizes. Accepts arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def merge_labels(
        self, labels: np.ndarray, shingle_sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the minimum label in each set's connected component, linking near duplicates and equal labels.

        Sets with the fewest unshared shingles are processed first, and already connected sets are never compared,
        so a cluster of near duplicates takes about one comparison per member.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bitsets = _shared_shingle_bits(shingle_sets, sizes)
        n_shared = np.bitwise_count(bitsets).sum(1, dtype=np.int64)
        labels = labels.copy()
        pending = np.ones(len(shingle_sets), bool)
        for i in np.argsort(sizes - n_shared):
            pending[i] = False
            could_match = self.is_reached(
                np.minimum(n_shared, n_shared[i]), sizes + sizes[i]
            )
            candidates = np.flatnonzero(pending & could_match & (labels != labels[i]))
            if len(candidates):
                overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                    1, dtype=np.int64
                )
                linked_labels = labels[
                    np.append(
                        candidates[
                            self.is_reached(overlap, sizes[candidates] + sizes[i])
                        ],
                        i,
                    )
                ]
                labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = self.n_collections * self.collection_size, 1
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=shape, dtype=np.uint32
            )
            | 1
        )


def _shared_shingle_bits(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    mask = is_shared[shingle_ids]
    row = np.repeat(np.arange(len(shingle_sets)), sizes)[mask]
    column = (is_shared.cumsum() - 1)[shingle_ids[mask]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64)
    )
    return bitsets
