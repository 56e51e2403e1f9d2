"""Model validation beyond a single random split: backtesting, cross-validation, feature ablation and drift."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Hashable, Mapping
from dataclasses import replace
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, lit

from cardsentry.functions.clock import month_label
from cardsentry.functions.literals import lookup_by_label
from cardsentry.functions.numbers import flag, ratio_or_zero
from cardsentry.operators.features import (
    GAP_COL,
    ROLLING_AVERAGE_COL,
    VELOCITY_SPANS,
    ZSCORE_COL,
    with_features,
)
from cardsentry.operators.logistic import (
    ALERT_THRESHOLD,
    FOLD,
    LogisticModel,
    ModelVariant,
    fit_in_scans,
    fit_logistic,
)
from cardsentry.operators.mart import SCORE_COL
from cardsentry.operators.metrics import average_precision
from cardsentry.operators.preparation import CATEGORICAL_INPUTS, Encoding, Scaling
from cardsentry.operators.ranking import is_in_first_k
from cardsentry.operators.slices import Slices
from cardsentry.operators.splits import (
    IS_TEST,
    MAX_CLASSES,
    class_sizes,
    stratified_folds,
)
from cardsentry.plans.evaluation import ranking_quality
from cardsentry.plans.training import Examples, store_model_columns
from cardsentry.session import run_concurrently
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import collect_bounded

N_FOLDS = 5
CACHED_ROWS_PER_CORE = 1_000_000
# Capped because a backtest fits one model per month.
MAX_MONTHS = 1_200

# Features excluded from each model variant.
ABLATIONS = {
    "no_velocity": (*VELOCITY_SPANS, GAP_COL),
    "no_spend": ("transaction_amt", ROLLING_AVERAGE_COL, ZSCORE_COL),
    "no_place": ("merchant_distance_miles", "is_out_of_region"),
    "no_night": ("is_late_night",),
    "no_categories": CATEGORICAL_INPUTS,
}


def out_of_time_backtest(clean_df: DataFrame, busy: Slices | None = None) -> DataFrame:
    """For each month, evaluate a model trained only on earlier months, using point-in-time features."""
    features_df = with_features(
        clean_df, (*VELOCITY_SPANS, GAP_COL, ROLLING_AVERAGE_COL, "zscore"), busy
    )
    features_df = features_df.withColumnRenamed("zscore", ZSCORE_COL).withColumn(
        "test_month", month_label("transaction_dt")
    )
    rows = Examples.of(store_model_columns(features_df, ["test_month"])).rows

    def fit_on_prior_months(month: str) -> LogisticModel:
        train_df = rows.where(col("test_month") < month)
        encoding, class_counts = Encoding.fit(train_df)
        return Examples(
            train_df, replace(encoding, gap_fill=encoding.gap_fill or 0), class_counts
        ).fit_logistic()

    n_train = _training_sizes_by_month(rows)
    models = _fit_all(
        {month: partial(fit_on_prior_months, month) for month in n_train}, rows
    )
    scores_df = materialize(
        _score_with_models(rows, "test_month", models).select(
            "test_month", "is_fraud", SCORE_COL
        )
    )
    is_flagged = col(SCORE_COL) >= ALERT_THRESHOLD
    alerts_df = scores_df.groupBy("test_month").agg(
        count_if(is_flagged).alias("n_flagged"),
        count_if(is_flagged & (col("is_fraud") == 1)).alias("tp"),
    )
    return alerts_df.join(
        average_precision(scores_df, SCORE_COL, ["test_month"]), "test_month"
    ).select(
        "test_month",
        lookup_by_label("test_month", n_train, "long").alias("n_train"),
        col("n").alias("n_test"),
        col("n_fraud").alias("test_fraud"),
        "n_flagged",
        "tp",
        ratio_or_zero("tp", "n_flagged").alias("precision"),
        ratio_or_zero("tp", "n_fraud").alias("recall"),
        "pr_auc",
    )


def out_of_fold_scores(examples: Examples, n_folds: int = N_FOLDS) -> DataFrame:
    """Score each row with a model and feature scaling fitted on the other folds."""
    # Materialize because assigning folds costs more than most of the downstream scans.
    folds_df = materialize(stratified_folds(examples.rows, n_folds))
    scalings = Scaling.fit_without_each(folds_df, examples.encoding, col(FOLD), n_folds)
    train_counts = _training_class_sizes_by_fold(folds_df, n_folds)
    models = _fit_variants(
        {
            fold: ModelVariant(scalings[fold], train_counts[fold], fold)
            for fold in range(n_folds)
        },
        folds_df,
    )
    scores_df = _score_with_models(folds_df, FOLD, models).select(
        "transaction_id", "is_fraud", FOLD, SCORE_COL
    )
    return scores_df.withColumn("lr_flagged", flag(col(SCORE_COL) >= ALERT_THRESHOLD))


def feature_ablation(
    examples: Examples, ablations: Mapping[str, Collection[str]] = ABLATIONS
) -> DataFrame:
    """Measure the drop in test-set average precision when the model is refitted without each feature group."""
    split_df, train_set = examples.split()
    full_scaling = train_set.fit_scaling()
    scalings = {"all": full_scaling} | {
        name: full_scaling.without(excluded) for name, excluded in ablations.items()
    }
    models = _fit_variants(
        {
            name: ModelVariant(scaling, train_set.sizes)
            for name, scaling in scalings.items()
        },
        train_set.rows,
    )
    scores_df = (
        split_df.where(IS_TEST)
        .select(
            "is_fraud", *(model.score().alias(name) for name, model in models.items())
        )
        .unpivot("is_fraud", list(scalings), "variant", SCORE_COL)
    )
    pr_auc_df = materialize(average_precision(scores_df, SCORE_COL, ["variant"]))
    feature_counts = {name: len(scaling.scales) for name, scaling in scalings.items()}
    return pr_auc_df.select(
        "variant",
        lookup_by_label("variant", feature_counts, "int").alias("n_features"),
        lit(train_set.n_rows).cast("long").alias("n_train"),
        col("n").alias("n_test"),
        col("n_fraud").alias("test_fraud"),
        "pr_auc",
        (pr_auc_df.where("variant = 'all'").first().pr_auc - col("pr_auc")).alias(
            "pr_auc_drop"
        ),
    )


def drift_comparison(history: Examples, new_features_df: DataFrame) -> DataFrame:
    """Train both models on ``history`` and evaluate them on new rows, alerting at the historical fraud rate.

    ``only_tp`` counts fraud that only the given model detects, which is the reason to keep an unsupervised model.
    """
    logistic, forest = history.fit_both()
    scores_df = materialize(
        new_features_df.where(history.encoding.is_usable()).select(
            "transaction_id",
            "is_fraud",
            logistic.score().alias(SCORE_COL),
            forest.score().alias("anomaly_score"),
        )
    )
    class_counts = history.sizes or class_sizes(history.rows)
    n_rows = scores_df.count()
    n_alerts = math.ceil(n_rows * Fraction(class_counts[1], sum(class_counts.values())))
    alert_flags = {
        model: is_in_first_k(
            scores_df, [-col(score_col), col("transaction_id")], n_alerts, n_rows
        )
        for model, score_col in (("logistic", SCORE_COL), ("forest", "anomaly_score"))
    }
    metric_exprs = [
        f"""struct('{model}' AS model, count(*) AS n, count_if(is_fraud = 1) AS n_fraud,
                   count_if({model}) AS n_flagged, count_if({model} AND is_fraud = 1) AS tp,
                   count_if({model} AND NOT {other_model} AND is_fraud = 1) AS only_tp)"""
        for model, other_model in (("logistic", "forest"), ("forest", "logistic"))
    ]
    return (
        scores_df.withColumns(alert_flags)
        .agg(array(*map(expr, metric_exprs)).alias("lines"))
        .select(inline("lines"))
        .withColumn(
            "pr_auc", lookup_by_label("model", ranking_quality(scores_df), "double")
        )
    )


def _fit_variants(
    variants: Mapping[Hashable, ModelVariant], rows: DataFrame
) -> dict[Hashable, LogisticModel]:
    """Fit each variant from scratch. For large tables, the variants share scans of ``rows``."""
    if all(variant.needs_scans for variant in variants.values()):
        return dict(zip(variants, fit_in_scans(rows, list(variants.values()))))

    def fit_variant(variant: ModelVariant) -> LogisticModel:
        return fit_logistic(
            variant.own_rows(rows), variant.scaling, sizes=variant.sizes
        )

    return _fit_all(
        {name: partial(fit_variant, variant) for name, variant in variants.items()},
        rows,
    )


def _fit_all(
    fit_fns: Mapping[Hashable, Callable[[], LogisticModel]], rows: DataFrame
) -> dict[Hashable, LogisticModel]:
    """Fit models on subsets of ``rows``, limiting concurrency by data size because each fit caches its own copy."""
    spark = rows.sparkSession
    max_concurrency = max(
        1,
        CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(rows.count(), 1),
    )
    return dict(
        zip(fit_fns, run_concurrently(spark, fit_fns.values(), max_concurrency))
    )


def _training_class_sizes_by_fold(
    folds_df: DataFrame, n_folds: int
) -> list[dict[int, int]]:
    """For each fold, return the row count per class across all other folds."""
    counts = collect_bounded(
        folds_df.groupBy(FOLD, "is_fraud").count(),
        n_folds * MAX_CLASSES,
        "classes of folds",
    )
    fold_counts = [
        Counter({label: n for row_fold, label, n in counts if row_fold == fold})
        for fold in range(n_folds)
    ]
    return [
        dict(sorted((sum(fold_counts, Counter()) - test_counts).items()))
        for test_counts in fold_counts
    ]


def _training_sizes_by_month(rows: DataFrame) -> dict[str, int]:
    """Return the number of rows before each month, omitting months where those rows lack either class."""
    counts = collect_bounded(
        rows.groupBy("test_month", "is_fraud").count(),
        2 * MAX_MONTHS,
        "classes of months",
    )
    train_counts, cumulative_counts = {}, Counter()
    for month, month_counts in groupby(sorted(counts), key=lambda row: row.test_month):
        if len(cumulative_counts) == 2:
            train_counts[month] = cumulative_counts.total()
        cumulative_counts.update({label: count for _, label, count in month_counts})
    return train_counts


def _score_with_models(
    rows: DataFrame, key_col: str, models: Mapping[Hashable, LogisticModel]
) -> DataFrame:
    """Score each row with the model matching its ``key_col`` value, dropping rows with no match.

    One union branch per model keeps the generated code small enough for the JVM to compile.
    """
    scored_dfs = [
        rows.where(col(key_col) == key).withColumn(SCORE_COL, model.score())
        for key, model in models.items()
    ]
    return reduce(
        DataFrame.union,
        scored_dfs,
        rows.where(lit(False)).withColumn(SCORE_COL, lit(0.0)),
    )
