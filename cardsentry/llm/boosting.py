"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as one array row per tree, with nodes in heap order.

    Node ``i`` routes to ``2i`` if the feature value is at most its threshold, and to ``2i + 1`` otherwise.
    All trees are complete: branches that stop early are padded to full depth with infinite thresholds.
    """

    base_log_odds: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict log odds with a level-by-level traversal, vectorized over all samples and trees."""
        n_trees, n_leaves = self.leaf_value.shape
        tree = np.arange(n_trees)
        node = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(samples, self.feature[tree, node], 1)
                > self.threshold[tree, node]
            )
        return self.base_log_odds + self.leaf_value[tree, node - n_leaves].sum(1)

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        return _sigmoid(self.log_odds(samples))


@dataclass(frozen=True)
class NewtonBooster:
    """Newton boosting on the logistic loss, with histogram-based split finding."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    n_bins: int = 128
    l2: float = 1.0
    min_leaf_weight: float = 0.2

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> BoostedTrees:
        """Fit 0/1 labels with per-feature monotonic ``constraints``: 1 non-decreasing, -1 non-increasing, 0 none."""
        bin_edges = [
            _compute_bin_thresholds(column, self.n_bins) for column in samples.T
        ]
        bins = np.stack(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)],
            axis=1,
        )
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        shape = self.n_trees, 1 << self.depth
        trees = BoostedTrees(
            base_log_odds,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
        )
        log_odds = np.full(len(samples), base_log_odds)
        for tree in range(self.n_trees):
            probs = _sigmoid(log_odds)
            grad_hess = np.stack([probs - labels, probs * (1 - probs)])
            stack = [(1, np.arange(len(samples)), (-np.inf, np.inf))]
            while stack:
                node, indices, bounds = stack.pop()
                levels_left = self.depth + 1 - node.bit_length()
                split = levels_left and self._best_split(
                    bins[indices], grad_hess[:, indices], bounds, constraints
                )
                if split:
                    feature, split_bin, left_bounds, right_bounds = split
                    trees.feature[tree, node], trees.threshold[tree, node] = (
                        feature,
                        bin_edges[feature][split_bin],
                    )
                    left = bins[indices, feature] <= split_bin
                    stack += [
                        (2 * node, indices[left], left_bounds),
                        (2 * node + 1, indices[~left], right_bounds),
                    ]
                else:
                    leaf_value = (
                        self.learning_rate
                        * self._leaf(grad_hess[:, indices].sum(1), bounds)[0]
                    )
                    trees.leaf_value[tree, (node << levels_left) - shape[1]] = (
                        leaf_value
                    )
                    log_odds[indices] += leaf_value
        return trees

    def _leaf(
        self, grad_hess_sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its gain, given gradient and Hessian sums."""
        gradient = grad_hess_sums[0]
        hessian = grad_hess_sums[1] + self.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + value * hessian / 2)

    def _best_split(
        self,
        bins: np.ndarray,
        grad_hess: np.ndarray,
        bounds: tuple[float, float],
        constraints: Sequence[int],
    ) -> tuple | None:
        """Find the valid split with the highest gain, or return ``None`` if no split reduces the loss.

        Returns the feature, the last bin of the left child, and the child bounds that enforce monotonicity.
        """
        hist = np.array(
            [
                [np.bincount(column, weights, self.n_bins) for column in bins.T]
                for weights in grad_hess
            ]
        )
        left = hist.cumsum(2)
        right = left[..., -1:] - left
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(right, bounds)
        is_valid = np.minimum(left[1], right[1]) >= self.min_leaf_weight
        is_valid &= np.array(constraints)[:, None] * (right_value - left_value) >= 0
        gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= 1e-9:
            return None
        midpoint = (left_value[best] + right_value[best]) / 2
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        return (
            *best,
            *{0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                constraints[best[0]]
            ],
        )


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Choose thresholds from the midpoints of distinct values, at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    gap_indices = np.diff(distinct).argsort()[-(n_bins // 4) :]
    quantile_indices = np.linspace(
        0, len(midpoints) - 1, n_bins - 1 - len(gap_indices)
    ).astype(int)
    return midpoints[np.union1d(gap_indices, quantile_indices)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
