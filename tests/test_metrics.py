"""Tests for metrics and thresholds on a hand-computed ten-row example, and for approximation error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cardsentry import schemas
from cardsentry.operators import metrics, thresholds
from cardsentry.operators.mart import SCORE_COL, filter_scored
from cardsentry.queries import upstream
from cardsentry.queries.metrics import approx_average_precision
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import create_local_df
from tests import brute_force
from tests.builders import create_df
from tests.compare import assert_same_rows

SCORES = [
    (0.97, 1),
    (0.9, 1),
    (0.9, 0),
    (0.7, 1),
    (0.5, 0),
    (0.4, 0),
    (0.3, 1),
    (0.2, 0),
    (0.1, 0),
    (0.05, 0),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "score double, is_fraud long", SCORES)


@pytest.fixture(scope="module")
def mart(spark, medium_source):
    return materialize(upstream.mart(spark, medium_source))


def test_threshold_sweep_is_inclusive_and_returns_zero_without_alerts(rows):
    expected = [
        (0.1, 0.9, 0.444, 1.0, 0.615),
        (0.9, 0.3, 0.667, 0.5, 0.571),
        (0.99, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(metrics.threshold_sweep(rows, "score", [0.1, 0.9, 0.99]), expected)


def test_classification_report(rows):
    report_df = metrics.classification_report(
        metrics.confusion_metrics(rows, col("score") >= 0.5)
    )
    expected = [
        ("0", 0.8, 0.667, 0.727, 6),
        ("1", 0.6, 0.75, 0.667, 4),
        ("accuracy", None, None, 0.7, 10),
        ("macro avg", 0.7, 0.708, 0.697, 10),
        ("weighted avg", 0.72, 0.7, 0.703, 10),
    ]
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize(
    "kept, expected",
    [
        ("true", (10, 4, (1 + 2 / 3 + 3 / 4 + 4 / 7) / 4)),
        ("is_fraud = 0", (6, 0, 0.0)),
        ("false", (0, 0, 0.0)),
    ],
)
def test_average_precision_is_not_interpolated(rows, kept, expected):
    assert_same_rows(metrics.average_precision(rows.where(kept), "score"), [expected])


def test_tied_scores_can_exceed_target_alert_volume(rows):
    thresholds_df = thresholds.thresholds_for_volumes(rows, "score", [2000, 3000])
    assert_same_rows(thresholds_df, [(2000, 0.9, 3, 0.3), (3000, 0.76, 3, 0.3)])


def test_find_min_cost_thresholds(spark, rows):
    scenarios_df = create_local_df(
        spark,
        [(1, "open", 10, 1, None), (2, "tight", 10, 1, 2999), (3, "closed", 10, 1, 0)],
        schemas.COST_SCENARIOS,
    )
    expected = [(1, 0.3, 7, 3, 0, 3), (2, 0.97, 1, 0, 3, 30), (3, None, 0, 0, 4, 40)]
    assert_same_rows(
        thresholds.find_min_cost_thresholds(rows, "score", scenarios_df), expected
    )
    no_fraud_result_df = thresholds.find_min_cost_thresholds(
        rows.where("is_fraud = 0"), "score", scenarios_df
    )
    assert_same_rows(
        no_fraud_result_df,
        [(scenario_id, None, 0, 0, 0, 0) for scenario_id in (1, 2, 3)],
    )


def test_approx_average_precision_is_within_tolerance(spark, medium_source, mart):
    scored_pdf = filter_scored(mart).toPandas()
    periods = dict(
        list(scored_pdf.groupby(scored_pdf.transaction_dt.dt.strftime("%Y_%m")))
    ) | {"all": scored_pdf}
    estimates = approx_average_precision(spark, medium_source).collect()
    assert {row.period for row in estimates} == set(periods)
    for row in estimates:
        period_pdf = periods[row.period]
        assert (row.n, row.n_fraud) == (len(period_pdf), period_pdf.is_fraud.sum())
        assert row.pr_auc == pytest.approx(
            brute_force.average_precision(period_pdf[SCORE_COL], period_pdf.is_fraud),
            abs=0.005,
        )


def test_approx_average_precision_is_exact_when_scores_share_one_bin(rows):
    single_bin_df = rows.selectExpr(
        "'all' AS period", "0.6 + score / 1e6 AS score", "is_fraud"
    )
    estimate = metrics.approx_average_precision(
        single_bin_df, "score", ["period"]
    ).first()
    assert estimate.pr_auc == pytest.approx(
        brute_force.average_precision(*zip(*SCORES))
    )


def test_approx_thresholds_are_within_rank_error(mart):
    scored_pdf = (
        filter_scored(mart).toPandas().fillna({"customer_home_region": "(null)"})
    )
    estimates = (
        thresholds.approx_thresholds(
            filter_scored(mart), SCORE_COL, "customer_home_region"
        )
        .fillna("(null)")
        .collect()
    )
    assert len(estimates) == 5 * scored_pdf.customer_home_region.nunique()
    for region, target_bps, n, threshold in estimates:
        scores = scored_pdf[SCORE_COL][scored_pdf.customer_home_region == region]
        quantile = 1 - target_bps / 10_000
        assert n == len(scores) and threshold in scores.values
        assert (scores < threshold).sum() <= (quantile + 0.001) * n + 1
        assert (scores <= threshold).sum() >= (quantile - 0.001) * n - 1
