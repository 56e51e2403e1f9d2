"""A quality classifier: ridge regression on random Fourier features (Rahimi and Recht, NeurIPS 2007).

The features approximate a Gaussian kernel over document statistics. Each partition computes partial sums of the
normal equations, so the fit uses every labelled document while shuffling only fixed-size matrices.
Isotonic regression on out-of-fold scores then calibrates the ridge scores into probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    rint,
    stddev_pop,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from cardsentry.functions.draws import DEFAULT_SEED
from cardsentry.llm.text_statistics import FEATURES, feature_matrix, quality_labels
from cardsentry.llm.workers import map_batches, map_partitions
from cardsentry.schemas import DOUBLE, build_schema
from cardsentry.sources.scratch import materialize, scratch_scope

N_FOURIER_FEATURES = 256
N_FOLDS = 3
# Number of tasks that reduce the per-partition sums. Only their results are collected to the driver.
N_REDUCERS = 16
# Bin width for calibrating ridge scores. Out-of-range scores are clipped into the first or last bin.
SCORE_STEP = 0.002
SCORE_RANGE = (-1.0, 2.0)

_PARTIAL_SUMS_SCHEMA = build_schema(sums=BinaryType())
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates ``exp(-|(x - y) / scales|^2 / 2)``, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, n_components: int, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies and phases for the given input length scales."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(scales), n_components)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, n_components),
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Transform each input vector into Fourier features, with the intercept as the last column."""
        components = np.sqrt(2 / len(self.phases)) * np.cos(
            vectors @ self.frequencies + self.phases
        )
        return np.column_stack([components, np.ones(len(vectors))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ridge model with an isotonic calibration curve through (``knots``, ``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def probability(self, vectors: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each feature vector is labelled good."""
        return np.interp(
            self.features.of(vectors) @ self.weights, self.knots, self.chances
        )

    def with_scores(self, stats_df: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to rows with text statistics. Empty and null texts are also scored."""
        score = map_batches(
            lambda vectors: self.probability(feature_matrix(vectors)),
            DOUBLE,
            col("features"),
        )
        return stats_df.withColumn("score", score)


def fit_quality_classifier(
    stats_df: DataFrame,
    labels: DataFrame,
    n_components: int = N_FOURIER_FEATURES,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> QualityClassifier:
    """Fit a classifier for ``labels.quality`` on all labelled rows of ``stats_df``, including duplicates.

    ``bandwidth`` is the kernel width in standard deviations. With a single class, every score equals that class's
    label. With no labels, every score is 0.5.
    """
    with scratch_scope(stats_df.sparkSession):
        vectors = stats_df.select("doc_id", col("features").alias("vector"))
        # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
        fold = pmod(xxhash64("vector"), lit(N_FOLDS)).alias("fold")
        train_df = materialize(
            vectors.join(quality_labels(labels), "doc_id").select(
                "vector", "label", fold
            )
        )
        stddevs = train_df.select(
            *(stddev_pop(col("vector")[i]) for i in range(len(FEATURES)))
        ).first()
        scales = bandwidth * np.array(
            [round(stddev or 0, 9) or 1.0 for stddev in stddevs]
        )
        features = FourierFeatures.draw(scales, n_components, seed)
        per_fold = _build_normal_equations(train_df, features)
        total = per_fold.sum(0)
        fold_weights = np.array(
            [_solve_ridge(total - held_out, l2_penalty) for held_out in per_fold]
        )
        knots, probabilities = fit_isotonic_curve(
            _bin_out_of_fold_scores(train_df, features, fold_weights) or [(0.0, 0.5, 1)]
        )
    return QualityClassifier(
        features, _solve_ridge(total, l2_penalty), knots, probabilities
    )


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit (score, label sum, row count) points by pooling adjacent violators; return the knots and fitted values."""
    blocks: list[tuple[float, float, float, int]] = []
    for score, total, n_rows in sorted(points):
        first = score
        while blocks and blocks[-1][2] * n_rows >= total * blocks[-1][3]:
            first, _, prev_total, prev_rows = blocks.pop()
            total, n_rows = total + prev_total, n_rows + prev_rows
        blocks.append((first, score, total, n_rows))
    knots = {
        score: total / n_rows
        for first, last, total, n_rows in blocks
        for score in (first, last)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute ``Z'[Z y]`` for each fold, where ``Z`` is the fold's feature matrix and ``y`` its labels."""
    n_features = len(features.phases) + 1
    shape = N_FOLDS, n_features, n_features + 1

    def sum_partition(rows: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        sums = np.zeros(shape)
        for batch in batched(rows, _ROW_BATCH_SIZE):
            vectors, labels, folds = map(np.array, zip(*batch))
            augmented = np.column_stack([features.of(vectors), labels])
            for fold in range(N_FOLDS):
                fold_rows = augmented[folds == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            yield (sums.tobytes(),)

    def merge_sums(partials: Iterable[tuple]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for [buffer] in partials),
            np.zeros(shape),
        )

    partial_sums_df = map_partitions(
        train_df, sum_partition, _PARTIAL_SUMS_SCHEMA
    ).repartition(N_REDUCERS)
    return merge_sums(
        map_partitions(
            partial_sums_df,
            lambda partials: [(merge_sums(partials).tobytes(),)],
            _PARTIAL_SUMS_SCHEMA,
        ).collect()
    )


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _bin_out_of_fold_scores(
    train_df: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> list[tuple]:
    """Bin the out-of-fold scores and return (score, label sum, row count) for each bin."""

    def score_out_of_fold(batch) -> np.ndarray:
        weights = fold_weights[batch.field("fold").to_numpy()]
        return np.clip(
            (features.of(feature_matrix(batch.field("vector"))) * weights).sum(1),
            *SCORE_RANGE
        )

    score_bin = (
        rint(
            map_batches(score_out_of_fold, DOUBLE, struct("vector", "fold"))
            / SCORE_STEP
        )
        * SCORE_STEP
    )
    binned_df = (
        train_df.select(score_bin.alias("step"), "label")
        .groupBy("step")
        .agg(F.sum("label"), count("*"))
    )
    return [tuple(row) for row in binned_df.collect()]
