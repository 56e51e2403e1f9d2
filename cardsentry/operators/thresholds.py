"""Select alert thresholds by target alert volume, by another detector's flag rate, or by cost."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from cardsentry.functions.literals import array_literal, lookup_by_label
from cardsentry.operators.metrics import (
    RATES,
    compute_detector_metrics,
    round_metrics,
    cumulative_counts_by_score,
)
from cardsentry.operators.ranking import quantiles
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import collect_bounded

# Alert volumes and review capacities are expressed per this many transactions.
VOLUME_BASE = 10_000
ALERT_TARGETS = (50, 100, 250, 500, 1000)

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
MAX_SCENARIOS = 10_000


def find_matching_threshold(
    df: DataFrame, score_col: str, baseline_flags: Column
) -> float | None:
    """Return the score threshold that matches a baseline detector's flag rate. ``df`` should be materialized."""
    n_rows, n_flagged = df.agg(count("*"), count_if(baseline_flags)).first()
    return quantiles(df, score_col, [1 - Fraction(n_flagged, max(n_rows, 1))], n_rows)[
        0
    ]


def compare_matched(
    df: DataFrame, score_col: str, name: str, baseline_name: str, baseline_flags: Column
) -> DataFrame:
    """Compare a score with a baseline detector at the threshold where their flag rates match."""
    df = materialize(
        df.select("is_fraud", score_col, baseline_flags.alias("other_flags"))
    )
    threshold = find_matching_threshold(df, score_col, col("other_flags"))
    detectors = {
        baseline_name: col("other_flags"),
        name: col(score_col) >= lit(threshold),
    }
    return compute_detector_metrics(df, detectors).select(
        "model",
        lookup_by_label("model", {name: threshold}, "double").alias("threshold"),
        *round_metrics(*RATES),
    )


def thresholds_for_volumes(
    df: DataFrame, score_col: str, targets: Sequence[int] = ALERT_TARGETS
) -> DataFrame:
    """Return the exact threshold and actual alert volume for each target. Tied scores can overshoot the target."""
    df = materialize(df.select("is_fraud", score_col))
    thresholds = dict(
        zip(
            targets,
            quantiles(
                df, score_col, [1 - Fraction(target, VOLUME_BASE) for target in targets]
            ),
        )
    )
    detectors = {
        target: col(score_col) >= lit(threshold)
        for target, threshold in thresholds.items()
    }
    return (
        compute_detector_metrics(df, detectors, "target_per_10k")
        .withColumn(
            "threshold", lookup_by_label("target_per_10k", thresholds, "double")
        )
        .where("threshold IS NOT NULL")
        .selectExpr("target_per_10k", "threshold", "tp + fp AS n_flagged", "flag_rate")
    )


def approx_thresholds(
    df: DataFrame, score_col: str, by: str, targets: Sequence[int] = ALERT_TARGETS
) -> DataFrame:
    """Estimate per-group thresholds for the target alert volumes using a mergeable quantile sketch."""
    percentiles = [1 - target / VOLUME_BASE for target in targets]
    quantiles_df = df.groupBy(by).agg(
        count("*").alias("n"),
        percentile_approx(score_col, percentiles, SKETCH_ACCURACY).alias("threshold"),
    )
    target_thresholds = inline(
        arrays_zip(lit(list(targets)).alias("target_per_10k"), "threshold")
    )
    return quantiles_df.select(by, "n", target_thresholds).select(
        by, "target_per_10k", "n", "threshold"
    )


def find_min_cost_thresholds(
    df: DataFrame, score_col: str, scenarios_df: DataFrame
) -> DataFrame:
    """Return each scenario's minimum-cost threshold within its review capacity. Null means flag nothing.

    Lowering the threshold without catching more fraud never reduces cost, so only scores with at least one
    fraud row are evaluated.
    """
    params_df = scenarios_df.select(
        "scenario_id", "missed_fraud_cost", "false_alarm_cost", "reviews_per_10k"
    )
    scenarios = [
        scenario.asDict()
        for scenario in collect_bounded(params_df, MAX_SCENARIOS, "cost scenarios")
    ]
    curve = cumulative_counts_by_score(df, score_col).group_totals(
        n=F.sum("new_rows"), n_fraud=F.sum("new_fraud")
    )
    candidate = "struct(threshold, n_flagged, tp)"
    # Emit the no-alerts candidate once, alongside the first score that has a fraud row.
    no_alerts = "struct(double(NULL) AS threshold, 0L AS n_flagged, 0L AS tp)"
    min_cost_df = (
        curve.rows.where("new_fraud > 0")
        .selectExpr(
            "n",
            "n_fraud",
            f"inline(IF(tp = new_fraud, array({candidate}, {no_alerts}), array({candidate})))",
        )
        .selectExpr("*", "n_flagged - tp AS fp", "n_fraud - tp AS fn")
        .select("*", inline(array_literal(scenarios, params_df.schema)))
        .where(
            f"reviews_per_10k IS NULL OR n_flagged * {VOLUME_BASE} <= least(reviews_per_10k, {VOLUME_BASE}) * n"
        )
        .withColumn(
            "total_cost", expr("fn * missed_fraud_cost + fp * false_alarm_cost")
        )
        .groupBy("scenario_id")
        .agg(
            F.min(struct("total_cost", "n_flagged", "threshold", "fp", "fn")).alias(
                "best"
            )
        )
    )
    metric_exprs = (
        f"zeroifnull(best.{name}) AS {name}"
        for name in ("n_flagged", "fp", "fn", "total_cost")
    )
    return params_df.join(min_cost_df, "scenario_id", "left").selectExpr(
        "scenario_id", "best.threshold", *metric_exprs
    )
