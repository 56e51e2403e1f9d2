"""Logistic regression fraud models, fitted on Spark or built from supplied weights, and scored as column expressions."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, least, lit, rand

from cardsentry.errors import InsufficientTrainingDataError
from cardsentry.functions.literals import array_literal, lookup_by_label
from cardsentry.functions.numbers import probability
from cardsentry.operators.newton import Design, FitProblem, FitResult
from cardsentry.operators.preparation import Scaling, level_index
from cardsentry.operators.splits import LABEL, balanced_weight, class_sizes
from cardsentry.schemas import DOUBLE, INT, TEXT, build_schema
from cardsentry.sources.scratch import materialize, scratch_scope
from cardsentry.sources.small import create_local_df

log = logging.getLogger(__name__)

FOLD = "fold"
ALERT_THRESHOLD = 0.90
MAX_ITERATIONS = 1000
# Every iteration is a Spark job, so scheduling overhead would dominate smaller tasks.
MIN_ROWS_PER_TASK = 100_000
MIN_TASKS = 4
# Larger datasets use Newton's method, unless the Hessian (quadratic in the number of terms) would be too large.
MAX_CACHED_ROWS = 500_000
MAX_NEWTON_TERMS = 1_000
START_ROWS_PER_CLASS = 100_000
# Tables above this multiple of START_ROWS_PER_CLASS get a second warm-start sample, which scales each row's
# sampling probability by 1 + MISJUDGED_BOOST * its prediction error.
SECOND_SAMPLE_FROM = 50
MISJUDGED_BOOST = 30
# Tolerances on the remaining improvement, relative to the objective: for warm-start samples and for the full dataset.
START_TOLERANCE = 1e-4
NEWTON_TOLERANCE = 1e-6

TERMS = build_schema(
    position=INT, term=TEXT, center=DOUBLE, scale=DOUBLE, coefficient=DOUBLE
)
_EXAMPLES = build_schema(features=VectorUDT(), label=DOUBLE, weight=DOUBLE)


@dataclass(frozen=True)
class Scorecard:
    """A model defined by a supplied intercept and weights that apply to unscaled feature columns."""

    intercept: float
    weights: Mapping[str, float]
    threshold: float = ALERT_THRESHOLD
    decimals: int = 9

    @property
    def inputs(self) -> list[str]:
        """The feature columns that the score depends on."""
        return list(self.weights)

    def score(self) -> Column:
        """Return the fraud probability rounded half up, or null if any input is null."""
        log_odds = lit(self.intercept)
        for name, weight in self.weights.items():
            log_odds += col(name) * float(weight)
        rounding_factor = 10.0**self.decimals
        return floor(probability(log_odds) * rounding_factor + 0.5) / rounding_factor


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Its coefficients apply to the scaled inputs."""

    scaling: Scaling
    intercept: float
    coefficients: list[float]
    converged: bool
    threshold: float = ALERT_THRESHOLD

    @property
    def inputs(self) -> list[str]:
        """The feature columns that the score depends on."""
        return list(dict.fromkeys(self.scaling.encoding.columns))

    def score(self) -> Column:
        """Return the fraud probability, or null if a numeric input is still null after encoding.

        Each categorical feature needs only one array lookup.
        """
        encoding = self.scaling.encoding
        slopes = [
            coefficient / scale
            for coefficient, scale in zip(self.coefficients, self.scaling.scales)
        ]
        log_odds = lit(
            self.intercept
            - sum(slope * center for slope, center in zip(slopes, self.scaling.centers))
        )
        slope_iter = iter(slopes)
        for feature, slope in zip(encoding.numbers(), slope_iter):
            log_odds += feature * slope
        for column, levels in encoding.levels.items():
            effects = array_literal([0.0, *islice(slope_iter, len(levels))], DOUBLE)
            log_odds += get(effects, level_index(column, levels))
        return probability(log_odds)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table: the intercept at position 0, then one row per encoded feature."""
        scaling = self.scaling
        feature_terms = zip(
            scaling.encoding.terms, scaling.centers, scaling.scales, self.coefficients
        )
        terms = [("intercept", 0.0, 1.0, self.intercept), *feature_terms]
        return create_local_df(
            spark, [(position, *term) for position, term in enumerate(terms)], TERMS
        )


Model = Scorecard | LogisticModel


class ModelVariant(NamedTuple):
    """One of several models fitted on a dataset: its scaling, training class ``sizes`` and optional held-out ``FOLD``."""

    scaling: Scaling
    sizes: dict[int, int]
    left_out: int | None = None

    @property
    def needs_scans(self) -> bool:
        """Whether the variant has too many rows to cache and few enough terms for Newton's method."""
        return (
            sum(self.sizes.values()) > MAX_CACHED_ROWS
            and len(self.scaling.scales) <= MAX_NEWTON_TERMS
        )

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Return the variant's training rows, excluding any held-out fold."""
        return rows if self.left_out is None else rows.where(col(FOLD) != self.left_out)

    def problem(self, n_folds: int) -> FitProblem:
        """Build a zero-initialized fit problem with balanced class weights and zero weight on the held-out fold."""
        class_weights = [
            sum(self.sizes.values()) / (2 * self.sizes[label]) for label in (0, 1)
        ]
        weights = np.outer(
            [fold != self.left_out for fold in range(n_folds)], class_weights
        )
        return FitProblem(self.scaling, weights, np.zeros(1 + len(self.scaling.scales)))


def require_both_classes(sizes: dict[int, int]) -> None:
    """Raise ``InsufficientTrainingDataError`` unless the classes are exactly legitimate (0) and fraud (1)."""
    if set(sizes) != {0, 1}:
        raise InsufficientTrainingDataError(
            f"fitting needs usable rows of both classes, 0 and 1, but the counts are {sizes}"
        )


def fit_logistic(
    rows: DataFrame,
    scaling: Scaling,
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
    sizes: dict[int, int] | None = None,
) -> LogisticModel:
    """Fit an L2-regularized logistic regression on valid training rows.

    Minimizes the class-balanced log loss plus ``penalty`` / 2 times the sum of squared coefficients.
    ``rows`` is read several times, so it should be materialized. Passing the class ``sizes`` saves a scan.
    """
    variant = ModelVariant(scaling, sizes or class_sizes(rows))
    if variant.needs_scans:
        return fit_in_scans(rows, [variant], penalty, max_iterations)[0]
    require_both_classes(variant.sizes)
    return _build_model_and_log(
        scaling,
        _fit_cached(rows, scaling, penalty, max_iterations, variant.sizes),
        max_iterations,
    )


def fit_in_scans(
    rows: DataFrame,
    variants: Sequence[ModelVariant],
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> list[LogisticModel]:
    """Minimize the ``fit_logistic`` objective with Newton's method, sharing each scan across all variants.

    The first variant must include the features of all the others.

    Samples are used only for a warm start, which reduces the number of full scans. Hard examples determine the
    optimum and are rare in a uniform sample of a very large table, so a second sample oversamples them.
    """
    for variant in variants:
        require_both_classes(variant.sizes)
    scaling, sizes, _ = variants[0]
    # Merge all folds after the last held-out fold into one.
    n_folds = 2 + max(
        (variant.left_out for variant in variants if variant.left_out is not None),
        default=-1,
    )
    fold = least(col(FOLD), lit(n_folds - 1)) if n_folds > 1 else lit(0)
    label = col(LABEL)
    problems = [variant.problem(n_folds) for variant in variants]

    def with_warm_starts(previous_results: Sequence[FitResult]) -> list[FitProblem]:
        return [
            problem._replace(start=result.parameters)
            for problem, result in zip(problems, previous_results)
        ]

    def fit_sample(
        sampling_prob: Column, sample_problems: Sequence[FitProblem]
    ) -> list[FitResult]:
        sampled_df = rows.withColumn("_chance", least(sampling_prob, lit(1.0))).where(
            rand(0) < col("_chance")
        )
        sample_design = Design.of(sampled_df, scaling, fold, label, 1 / col("_chance"))
        with scratch_scope(rows.sparkSession):
            sample_design = Design(
                materialize(sample_design.rows).coalesce(MIN_TASKS), scaling
            )
            return sample_design.minimize(
                sample_problems, penalty, START_TOLERANCE, max_iterations
            )

    sample_fraction = START_ROWS_PER_CLASS / lookup_by_label(LABEL, sizes, "double")
    warm_starts = fit_sample(sample_fraction, problems)
    if (
        warm_starts[0].converged
        and sum(sizes.values()) > SECOND_SAMPLE_FROM * START_ROWS_PER_CLASS
    ):
        error = F.abs(label - _build_model(scaling, warm_starts[0]).score())
        warm_starts = fit_sample(
            sample_fraction * (1 + MISJUDGED_BOOST * error),
            with_warm_starts(warm_starts),
        )

    full_design = Design.of(rows, scaling, fold, label, lit(1.0))
    results = full_design.minimize(
        with_warm_starts(warm_starts), penalty, NEWTON_TOLERANCE, max_iterations
    )
    return [
        _build_model_and_log(variant.scaling, result, max_iterations)
        for variant, result in zip(variants, results)
    ]


def _build_model_and_log(
    scaling: Scaling, result: FitResult, max_iterations: int
) -> LogisticModel:
    """Log whether the fit converged and return the fitted model."""
    if result.converged:
        log.info("the logistic fit converged after %d iterations", result.iterations)
    else:
        log.warning(
            "the logistic fit did not converge within %d iterations", max_iterations
        )
    return _build_model(scaling, result)


def _build_model(scaling: Scaling, result: FitResult) -> LogisticModel:
    intercept, *coefficients = result.parameters.tolist()
    return LogisticModel(scaling, intercept, coefficients, result.converged)


def _fit_cached(
    rows: DataFrame,
    scaling: Scaling,
    penalty: float,
    max_iterations: int,
    sizes: dict[int, int],
) -> FitResult:
    """Fit with MLlib's L-BFGS, which caches the rows and may make hundreds of passes over them."""
    n_rows = sum(sizes.values())
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=_gradient_tolerance(n_rows),
    )
    # Centering only shifts the unpenalized intercept, so apply it after the fit to keep the vectors
    # sparse. Reading them from Parquet is several times faster than converting arrays row by row.
    columns = (
        scaling.sparse_vector(),
        col(LABEL).cast("double"),
        balanced_weight(sizes),
    )
    with scratch_scope(rows.sparkSession):
        train_df = materialize(rows.select(*columns).toDF(*_EXAMPLES.names), _EXAMPLES)
        model = estimator.fit(
            train_df.coalesce(max(MIN_TASKS, n_rows // MIN_ROWS_PER_TASK))
        )

    iterations = model.summary.totalIterations
    coefficients = model.coefficients.toArray().tolist()
    shift = sum(
        w * center / scale
        for w, center, scale in zip(coefficients, scaling.centers, scaling.scales)
    )
    return FitResult(
        np.array([model.intercept + shift, *coefficients]),
        iterations,
        iterations < max_iterations,
    )


def _gradient_tolerance(n_rows: int) -> float:
    """Return the convergence tolerance for the gradient, relative to the objective.

    The penalty guarantees a curvature of only 1 / n, so at gradient g the objective may still improve by n g^2 / 2.
    This happens in practice: high-volume customers compress the scaled velocity features of all other customers.
    """
    return min(1e-4, 0.03 / math.sqrt(n_rows))
