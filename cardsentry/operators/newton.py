"""Newton's method for L2-regularized logistic regression, fitting several models at once.

Each iteration is one scan with no caching: tasks emit only partial sums of each model's loss, gradient and Hessian.
Unlike first-order methods, it needs no extra iterations when a high-volume customer makes two features nearly collinear.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType

from cardsentry.operators.preparation import Scaling
from cardsentry.schemas import DOUBLE, LONG, build_schema

# Approximate cap on the change in a categorical level's log odds per step. Rare levels can have near-zero curvature.
MAX_LEVEL_STEP = 4

_PARTIAL_SUMS_SCHEMA = build_schema(entry=LONG, part=DOUBLE)


class FitProblem(NamedTuple):
    """A model to fit: its feature scaling, row ``weights`` by fold and label, and initial parameters (``start``)."""

    scaling: Scaling
    weights: np.ndarray
    start: np.ndarray


class FitResult(NamedTuple):
    """Fitted parameters (intercept, then scaled-feature coefficients), iteration count and convergence status."""

    parameters: np.ndarray
    iterations: int
    converged: bool


@dataclass(frozen=True)
class Design:
    """A distributed design matrix with fold, label, weight, numeric feature and categorical level index columns.

    Tasks scale the numeric features and treat the levels as one-hot encoded.
    """

    rows: DataFrame
    scaling: Scaling

    @classmethod
    def of(
        cls,
        df: DataFrame,
        scaling: Scaling,
        fold: Column,
        label: Column,
        weight: Column,
    ) -> "Design":
        """Build the design matrix from valid feature rows, for models using any subset of the features in ``scaling``."""
        columns = [
            fold,
            label.cast("int"),
            weight,
            *scaling.encoding.numbers(),
            *scaling.encoding.level_numbers(),
        ]
        return cls(
            df.select(
                *(column.alias(f"c{index}") for index, column in enumerate(columns))
            ),
            scaling,
        )

    def minimize(
        self,
        problems: Sequence[FitProblem],
        penalty: float,
        tolerance: float,
        max_scans: int,
    ) -> list[FitResult]:
        """Minimize each weighted log loss plus ``penalty`` / 2 times the sum of squared coefficients.

        A fit converges when the estimated remaining improvement is at most ``tolerance`` times the objective.
        Steps that increase the objective are halved and retried.
        """
        results = [FitResult(problem.start, max_scans, False) for problem in problems]
        steps = {
            index: np.zeros_like(problem.start)
            for index, problem in enumerate(problems)
        }
        best_objectives = dict.fromkeys(steps, np.inf)
        n_scans = 0
        while steps and n_scans < max_scans:
            n_scans += 1
            candidates = {
                index: results[index].parameters + step for index, step in steps.items()
            }
            evaluations = self._objectives(
                [problems[index] for index in candidates],
                list(candidates.values()),
                penalty,
            )
            for (index, candidate), (objective, gradient, hessian) in zip(
                candidates.items(), evaluations
            ):
                if not objective <= best_objectives[index]:
                    steps[index] /= 2
                    continue
                best_objectives[index], steps[index] = (
                    objective,
                    np.linalg.lstsq(hessian, -gradient, rcond=None)[0],
                )
                results[index] = FitResult(
                    candidate,
                    n_scans,
                    bool(-gradient @ steps[index] / 2 <= tolerance * objective),
                )
                if results[index].converged:
                    del steps[index]
        return results

    def _objectives(
        self,
        problems: Sequence[FitProblem],
        points: Sequence[np.ndarray],
        penalty: float,
    ) -> Iterator[tuple]:
        """Yield each problem's regularized objective, gradient and damped Hessian at the corresponding point."""
        transforms = [self._to_scaled(problem.scaling) for problem in problems]
        models = [
            (problem.weights, point @ transform)
            for problem, point, transform in zip(problems, points, transforms)
        ]
        levels = np.arange(
            1 + len(self.scaling.encoding.numeric), 1 + len(self.scaling.scales)
        )
        for point, transform, (loss, gradient, hessian) in zip(
            points, transforms, self._sums(models)
        ):
            hessian[levels, levels] = np.maximum(
                hessian[levels, levels], abs(gradient[levels]) / MAX_LEVEL_STEP
            )
            ridge = np.diag([0.0, *[penalty] * (len(point) - 1)])
            yield (
                loss + point @ ridge @ point / 2,
                transform @ gradient + ridge @ point,
                transform @ hessian @ transform.T + ridge,
            )

    def _to_scaled(self, scaling: Scaling) -> np.ndarray:
        """Return the matrix that maps a design row to a model's scaled features, both with a leading 1 for the intercept."""
        base, encoding = self.scaling, scaling.encoding
        term_indices = {
            term: index
            for index, term in enumerate(
                zip(base.encoding.columns, base.encoding.terms)
            )
        }
        matrix = np.zeros((1 + len(scaling.scales), 1 + len(term_indices)))
        matrix[0, 0] = 1
        for row, term in enumerate(zip(encoding.columns, encoding.terms)):
            index = term_indices[term]
            center, scale = (
                (base.centers[index], base.scales[index])
                if index < len(base.encoding.numeric)
                else (0, 1)
            )
            matrix[1 + row, [0, 1 + index]] = (
                np.array([center - scaling.centers[row], scale]) / scaling.scales[row]
            )
        return matrix

    def _sums(self, models: Sequence[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        """Yield the loss, gradient and Hessian summed over all rows for each ``(weights, coefficients)`` pair."""
        n_numeric = len(self.scaling.encoding.numeric)
        size = 2 + len(self.scaling.scales)
        names = _PARTIAL_SUMS_SCHEMA.names
        centers = self.scaling.centers[:n_numeric]
        scales = self.scaling.scales[:n_numeric]
        offsets = np.cumsum(
            [n_numeric, *map(len, self.scaling.encoding.levels.values())]
        )
        # The last index is padding for null and unseen levels. Each accumulator stacks the Hessian, gradient and loss.
        shape = (len(models), size + 2, size)
        padded_models = [(weights, np.append(coefs, 0)) for weights, coefs in models]
        # Spark converts a row to Arrow much faster as a single array than as one column per feature.
        packed_df = self.rows.select(array(*self.rows.columns).cast(ArrayType(DOUBLE)))
        n_columns = len(self.rows.columns)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = np.zeros(shape)
            for batch in batches:
                columns = batch.column(0).flatten().to_numpy().reshape(-1, n_columns).T
                (fold, label), levels = columns[:2].astype(int), columns[
                    3 + n_numeric :
                ].astype(int)
                dense = np.array(
                    [
                        np.ones(len(label)),
                        *((x - c) / s for x, c, s in zip(columns[3:], centers, scales)),
                    ]
                )
                one_hot_indices = [
                    np.where(level, level + offset, size - 1)
                    for level, offset in zip(levels, offsets)
                ]
                for acc, (weights, coefs) in zip(partial_sums, padded_models):
                    log_odds = coefs[: len(dense)] @ dense + sum(
                        coefs[indices] for indices in one_hot_indices
                    )
                    weight = weights[fold, label] * columns[2]
                    softplus = np.logaddexp(0, log_odds)
                    residual = weight * (np.exp(log_odds - softplus) - label)
                    weighted_dense = dense * (weight * np.exp(log_odds - 2 * softplus))
                    acc[-1, 0] += weight @ (softplus - label * log_odds)
                    acc[-2, : len(dense)] += dense @ residual
                    acc[: len(dense), : len(dense)] += weighted_dense @ dense.T
                    for i, indices in enumerate(one_hot_indices):
                        acc[-2] += np.bincount(indices, residual, size)
                        acc[: len(dense)] += [
                            np.bincount(indices, values, size)
                            for values in weighted_dense
                        ]
                        for row_indices in one_hot_indices[: i + 1]:
                            np.add.at(
                                acc.ravel(),
                                row_indices * size + indices,
                                weighted_dense[0],
                            )
            nonzero_indices = np.flatnonzero(partial_sums)
            yield pa.record_batch(
                [nonzero_indices, partial_sums.ravel()[nonzero_indices]], names=names
            )

        sums_df = (
            packed_df.mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
            .groupBy("entry")
            .agg(F.sum("part"))
        )
        totals = np.zeros(shape)
        totals.put(*(column.to_numpy() for column in sums_df.toArrow().columns))
        for total in totals:
            upper = np.triu(total[: size - 1, :-1])
            yield total[-1, 0], total[-2, :-1], upper + np.triu(upper, 1).T
