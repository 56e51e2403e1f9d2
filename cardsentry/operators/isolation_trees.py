"""NumPy routines that ``forest`` runs inside Spark tasks to fit a tree and compute path lengths for a batch.

The root is node 1, and node k has children 2k (at or below the split threshold) and 2k + 1.
"""

import math

import numpy as np

EULER_GAMMA = 0.5772156649


def expected_depth(size: int) -> float:
    """Return the average number of additional splits needed to isolate one of ``size`` rows."""
    if size <= 2:
        return size - 1.0
    return 2 * (math.log(size - 1) + EULER_GAMMA) - 2 * (size - 1) / size


def grow(sample: np.ndarray, random: np.random.Generator) -> list[tuple]:
    """Fit a tree and return its ``(node_id, 1-based feature, cut, size)`` tuples. Leaves have no feature or cut."""
    max_depth = (len(sample) - 1).bit_length()
    nodes, stack = [], [(1, sample)]
    while stack:
        node_id, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if node_id.bit_length() > max_depth or splittable_features.size == 0:
            nodes.append((node_id, None, None, len(rows)))
            continue
        feature = int(splittable_features[random.integers(splittable_features.size)])
        cut = min(
            random.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        left_mask = rows[:, feature] <= cut
        nodes.append((node_id, feature + 1, cut, len(rows)))
        stack += [(2 * node_id, rows[left_mask]), (2 * node_id + 1, rows[~left_mask])]
    return nodes


class FeatureBatch:
    """Feature columns for a batch. Categorical features stay as level indices instead of being one-hot expanded."""

    def __init__(
        self,
        inputs: list[np.ndarray],
        level_encodings: list[tuple[list[float], list[float]]],
    ):
        self._numbers = inputs[: len(inputs) - len(level_encodings)]
        self._entries = [
            (levels, level_index, off_value, on_value)
            for levels, encoding in zip(inputs[len(self._numbers) :], level_encodings)
            for level_index, (off_value, on_value) in enumerate(zip(*encoding), 1)
        ]

    def exceeds(self, feature: int, cut: float) -> np.ndarray:
        """Return a boolean mask of the rows whose value for ``feature`` (1-based) is greater than ``cut``."""
        if feature <= len(self._numbers):
            return self._numbers[feature - 1] > cut
        levels, level_index, off_value, on_value = self._entries[
            feature - 1 - len(self._numbers)
        ]
        return (
            levels == level_index
            if off_value <= cut < on_value
            else np.full(len(levels), off_value > cut)
        )


def path_lengths(tree: dict[int, tuple], columns: FeatureBatch) -> np.ndarray:
    """Return each row's path length in a tree given as ``{node_id: (feature, cut, size)}``.

    Each split compares a whole contiguous column and selects between its subtrees' leaf indices (one byte by
    default), which increase from left to right. This is several times faster than traversing the tree per row.
    """
    leaf_path_lengths = []
    leaf_index_type = np.min_scalar_type(len(tree) // 2).type

    def find_leaf_indices(node_id: int):
        feature, cut, size = tree[node_id]
        if feature is None:
            leaf_path_lengths.append(node_id.bit_length() - 1 + expected_depth(size))
            return leaf_index_type(len(leaf_path_lengths) - 1)
        left = find_leaf_indices(2 * node_id)
        right = find_leaf_indices(2 * node_id + 1)
        return np.maximum(left, right * columns.exceeds(feature, cut).view(np.uint8))

    leaf_indices = find_leaf_indices(1)
    return np.take(leaf_path_lengths, leaf_indices)
