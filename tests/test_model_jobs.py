"""Tests for model training jobs, checking reported metrics against NumPy and performance on held-out data."""

import math
import random

import numpy as np
import pytest

from cardsentry import schemas
from cardsentry.operators import logistic
from cardsentry.operators.features import build_feature_table
from cardsentry.operators.mart import SCORE_COL
from cardsentry.operators.metrics import threshold_sweep
from cardsentry.operators.preparation import Encoding
from cardsentry.operators.splits import split_summary
from cardsentry.plans import evaluation, training, validation
from cardsentry.queries import models, reporting, upstream
from cardsentry.queries.upstream_sql import HISTORY_CTES, HISTORY_AND_CURRENT_CTES
from tests import brute_force
from tests.builders import at, transactions, txn, write_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.work import measured

IS_USABLE = "transaction_amt + merchant_distance_miles IS NOT NULL"


@pytest.fixture(scope="module")
def result(examples):
    return evaluation.evaluate_models(examples)


def test_evaluation_reports_are_consistent_with_scores(result, tmp_path):
    reports = result.keep_reports(tmp_path)
    scores_pdf = result.scores.toPandas()
    train_pdf = scores_pdf[scores_pdf.split == "train"]
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    cutoff = np.quantile(train_pdf.anomaly_score, 1 - train_pdf.is_fraud.mean())
    matched_threshold = np.quantile(
        test_pdf[SCORE_COL], 1 - (test_pdf.anomaly_score > cutoff).mean()
    )
    expected = {
        "logistic": (0.5, test_pdf[SCORE_COL], test_pdf[SCORE_COL] >= 0.5),
        "forest": (cutoff, test_pdf.anomaly_score, test_pdf.anomaly_score > cutoff),
        "logistic_matched": (
            matched_threshold,
            test_pdf[SCORE_COL],
            test_pdf[SCORE_COL] >= matched_threshold,
        ),
    }

    rows_by_model = {row.model: row for row in reports["model_comparison"].collect()}
    assert len(test_pdf) == math.ceil(0.3 * len(scores_pdf))
    for name, (threshold, score, flags) in expected.items():
        row = rows_by_model[name]
        assert (row.n_train, row.n_test, row.test_fraud) == (
            len(train_pdf),
            len(test_pdf),
            test_pdf.is_fraud.sum(),
        )
        assert (row.tp, row.tp + row.fp) == (
            test_pdf.is_fraud[flags].sum(),
            flags.sum(),
        )
        assert row.threshold == pytest.approx(threshold)
        assert row.pr_auc == pytest.approx(
            brute_force.average_precision(score, test_pdf.is_fraud)
        )
        assert row.pr_auc > 10 * test_pdf.is_fraud.mean()
    assert (
        rows_by_model["logistic_matched"].precision
        > rows_by_model["forest"].precision
        > rows_by_model["logistic"].precision
    )
    row_counts = {name: report_df.count() for name, report_df in reports.items()}
    assert row_counts == {
        "model_comparison": 3,
        "classification_reports": 15,
        "threshold_sweep": 8,
        "split_summary": 2,
    }
    assert_same_rows(reports["split_summary"], split_summary(result.scores))
    assert_same_rows(
        reports["threshold_sweep"], threshold_sweep(result.held_out, SCORE_COL)
    )


def test_classification_reports_match_held_out_predictions(
    spark, medium_source, result
):
    report = {
        row[:2]: row[2:]
        for row in models.held_out_class_reports(spark, medium_source).collect()
    }
    held_out_pdf = result.held_out.withColumns(result.detectors()).toPandas()
    for name in ("logistic", "forest", "logistic_matched"):
        for label in (0, 1):
            actual = held_out_pdf.is_fraud == label
            predicted = held_out_pdf[name] == label
            f1 = 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
            expected = (
                actual[predicted].mean(),
                predicted[actual].mean(),
                f1,
                actual.sum(),
            )
            assert report[name, str(label)] == pytest.approx(expected, abs=0.0006)


def test_anomaly_cutoff_matches_training_fraud_rate(examples):
    flags_pdf = training.flag_anomalies(examples).toPandas()
    train_pdf = flags_pdf[flags_pdf.split == "train"]
    test_pdf = flags_pdf[flags_pdf.split == "test"]
    assert flags_pdf.cutoff.unique() == pytest.approx(
        [np.quantile(train_pdf.anomaly_score, 1 - train_pdf.is_fraud.mean())]
    )
    assert (flags_pdf.is_anomaly == (flags_pdf.anomaly_score > flags_pdf.cutoff)).all()
    assert (
        test_pdf.is_fraud[test_pdf.is_anomaly == 1].mean()
        > 10 * test_pdf.is_fraud.mean()
    )


def test_out_of_fold_scores_use_models_trained_on_other_folds(examples):
    scored_df = validation.out_of_fold_scores(examples, n_folds=3)
    vectors_df = examples.rows.select(
        "transaction_id", examples.encoding.vector().alias("vector")
    )
    pdf = scored_df.join(vectors_df, "transaction_id").toPandas()
    inputs = np.stack(pdf.vector)
    labels = pdf.is_fraud.to_numpy()
    held_out = (pdf.fold == 1).to_numpy()
    scaled = (inputs - inputs[~held_out].mean(axis=0)) / np.maximum(
        inputs[~held_out].std(axis=0), 1e-9
    )
    coefficients = brute_force.newton_logistic(scaled[~held_out], labels[~held_out])
    abs_errors = np.abs(
        pdf[SCORE_COL]
        - (1 + np.tanh((coefficients[0] + scaled @ coefficients[1:]) / 2)) / 2
    )
    assert abs_errors[held_out].mean() < 0.002 < abs_errors[~held_out].mean()
    assert brute_force.average_precision(pdf[SCORE_COL], labels) > 10 * labels.mean()


def test_ablating_velocity_features_reduces_pr_auc(examples):
    rows_by_variant = {
        row.variant: row for row in validation.feature_ablation(examples).collect()
    }
    n_features = len(examples.encoding.terms)
    n_dropped = {
        "all": 0,
        "no_velocity": 3,
        "no_spend": 3,
        "no_place": 2,
        "no_night": 1,
        "no_categories": n_features - 9,
    }
    assert {
        name: n_features - row.n_features for name, row in rows_by_variant.items()
    } == n_dropped
    assert all(
        row.pr_auc + row.pr_auc_drop == pytest.approx(rows_by_variant["all"].pr_auc)
        for row in rows_by_variant.values()
    )
    assert (
        rows_by_variant["all"].pr_auc_drop == 0
        and rows_by_variant["no_velocity"].pr_auc_drop > 0.05
    )
    assert {row.n_train + row.n_test for row in rows_by_variant.values()} == {
        examples.rows.count()
    }


def test_backtest_trains_on_earlier_months_only(spark, medium_source):
    result_df = models.out_of_time_backtest(spark, medium_source)
    expected_sql = f"""{HISTORY_CTES}
        SELECT strftime(transaction_dt, '%Y_%m') AS test_month,
            (sum(count(*)) OVER (ORDER BY test_month) - count(*))::BIGINT AS n_train,
            count(*) AS n_test, sum(is_fraud)::BIGINT AS test_fraud
        FROM clean WHERE {IS_USABLE} GROUP BY test_month QUALIFY n_train > 0"""
    assert_matches_sql(
        result_df.select("test_month", "n_train", "n_test", "test_fraud"),
        expected_sql,
        medium_source,
    )
    assert all(
        row.pr_auc > 10 * row.test_fraud / row.n_test and row.precision > 0.5
        for row in result_df.collect()
    )


def test_saved_model_scores_exactly_the_new_ids(spark, medium_source):
    result_df = models.score_with_saved_model(spark, medium_source)
    expected_sql = f"""{HISTORY_AND_CURRENT_CTES} SELECT transaction_id, {IS_USABLE} AS scored
        FROM clean_now ANTI JOIN raw_transactions USING (transaction_id)"""
    assert_matches_sql(
        result_df.selectExpr("transaction_id", f"{SCORE_COL} IS NOT NULL AS scored"),
        expected_sql,
        medium_source,
    )
    scored_pdf = result_df.dropna().toPandas()
    assert (
        brute_force.average_precision(scored_pdf[SCORE_COL], scored_pdf.is_fraud)
        > 10 * scored_pdf.is_fraud.mean()
    )


def test_drift_comparison_gives_both_models_the_same_alert_volume(
    spark, medium_source, examples
):
    forest_row, logistic_row = (
        models.drift_model_comparison(spark, medium_source).orderBy("model").collect()
    )
    fraud_rate = examples.rows.selectExpr("avg(is_fraud)").first()[0]
    assert (
        forest_row.n_flagged
        == logistic_row.n_flagged
        == math.ceil(forest_row.n * fraud_rate)
    )
    assert forest_row.tp - forest_row.only_tp == logistic_row.tp - logistic_row.only_tp
    assert (
        min(forest_row.pr_auc, logistic_row.pr_auc)
        > 5 * forest_row.n_fraud / forest_row.n
    )


def test_build_mart_keeps_unscored_rows(spark, small_source):
    mart_df = models.build_mart(spark, small_source)
    expected_sql = f"{HISTORY_CTES} SELECT * EXCLUDE (lr_fraud_score, lr_flagged), {IS_USABLE} AS scored FROM mart"
    actual_df = mart_df.selectExpr(
        "* EXCEPT (lr_fraud_score, lr_flagged)", f"{SCORE_COL} IS NOT NULL AS scored"
    )
    assert_matches_sql(actual_df, expected_sql, small_source)
    assert mart_df.where(f"lr_flagged != IF({SCORE_COL} >= 0.9, 1, 0)").isEmpty()


def test_dashboard_reads_only_the_stored_mart(spark, small_source):
    files = reporting.dashboard_measures(spark, small_source).inputFiles()
    assert files and all("/fraud_mart/" in path for path in files)


def test_held_out_sweep_trades_recall_for_precision(spark, medium_source):
    sweep_pdf = (
        models.held_out_threshold_sweep(spark, medium_source)
        .orderBy("threshold")
        .toPandas()
    )
    assert (
        len(sweep_pdf) == 8
        and sweep_pdf.flag_rate.is_monotonic_decreasing
        and sweep_pdf.recall.is_monotonic_decreasing
    )
    assert sweep_pdf.set_index("threshold").f1[0.9] > 0.6


@pytest.fixture
def too_many_to_cache(spark, monkeypatch):
    """Return 4,000 examples and force the uncached training path used for large tables."""
    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(logistic, "START_ROWS_PER_CLASS", 100)
    columns = (
        "id % 100 AS x",
        "string(id % 3) AS kind",
        "bigint(pmod(hash(id), 300) < id % 100) AS is_fraud",
    )
    df = spark.range(4_000).selectExpr("string(id) AS transaction_id", *columns)
    return training.Examples(df, Encoding(None, ["x"], {"kind": ["0", "1"]}))


def test_fold_models_share_scans_and_exclude_held_out_fold(spark, too_many_to_cache):
    with measured(spark) as job_metrics:
        scores = validation.out_of_fold_scores(too_many_to_cache)
    assert job_metrics["wrote"] < 1.2 * 4_000 and job_metrics["read"] < 13 * 4_000
    scores = scores.toPandas()
    ids = scores.transaction_id.astype(int).to_numpy()
    labels = scores.is_fraud.to_numpy()
    inputs = np.column_stack([ids % 100, ids % 3 == 0, ids % 3 == 1])
    for fold in range(validation.N_FOLDS):
        train_mask = (scores.fold != fold).to_numpy()
        scaled = (inputs - inputs[train_mask].mean(axis=0)) / inputs[train_mask].std(
            axis=0
        )
        intercept, *coefficients = brute_force.newton_logistic(
            scaled[train_mask], labels[train_mask]
        )
        expected = 1 / (1 + np.exp(-intercept - scaled[~train_mask] @ coefficients))
        assert scores[SCORE_COL][~train_mask].to_numpy() == pytest.approx(
            expected, abs=2e-3
        )


def test_ablated_models_share_scans_and_match_separate_fits(
    spark, too_many_to_cache, monkeypatch
):
    ablations = {"no_x": ["x"], "no_kind": ["kind"]}
    calls, fit_in_scans = [], validation.fit_in_scans
    monkeypatch.setattr(
        validation,
        "fit_in_scans",
        lambda *args: calls.append(args) or fit_in_scans(*args),
    )
    shared_pr_auc = dict(
        validation.feature_ablation(too_many_to_cache, ablations)
        .select("variant", "pr_auc")
        .collect()
    )
    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 4_000)
    separate_pr_auc = dict(
        validation.feature_ablation(too_many_to_cache, ablations)
        .select("variant", "pr_auc")
        .collect()
    )
    assert [len(variants) for _, variants in calls] == [3]
    assert shared_pr_auc == pytest.approx(separate_pr_auc, abs=1e-3)


def test_new_ids_are_detected_without_reshuffling_history(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = [txn(f"T{n}", customer_id=f"C{n}") for n in range(2_000)] + [
        txn("REPAIRED", merchant_category=None)
    ]
    incoming = [
        txn("T1"),
        txn("T2", "05-01 10:00"),
        txn("REPAIRED"),
        txn(None),
        *[txn("NEW", "06-01 10:30")] * 2,
    ]
    write_rows(tmp_path / "raw_transactions.parquet", history, schemas.TRANSACTIONS)
    deliveries = [row | {"delivered_at": at("06-02 00:00")} for row in incoming]
    write_rows(tmp_path / "new_transactions.parquet", deliveries, schemas.DELIVERIES)
    with measured(session) as job_metrics:
        features_df = models._new_features(session, tmp_path)
    assert_same_rows(
        features_df.select("transaction_id", "txns_last_1hr"), [("NEW", 3)]
    )
    assert job_metrics["shuffled"] < 2.5 * 2_000


def test_examples_shuffle_risk_flags_instead_of_region_columns(spark, tmp_path):
    rng = random.Random(0)
    history = [
        txn(f"T{n}", "06-01 03:00", merchant_region=rng.randbytes(256).hex())
        for n in range(2_000)
    ]
    write_rows(tmp_path / "raw_transactions.parquet", history, schemas.TRANSACTIONS)
    with measured(spark) as job_metrics:
        df = upstream.examples(spark, tmp_path).rows
    assert job_metrics["shuffles"] < 200 * 2_000
    assert_same_rows(
        df.groupBy("is_out_of_region", "is_late_night").count(), [(1, 1, 2_000)]
    )


def test_new_row_features_prune_history_columns_before_shuffle(spark, tmp_path):
    rng = random.Random(0)
    history = [
        txn(f"T{n}", transaction_amt=float(n), card_type=rng.randbytes(256).hex())
        for n in range(2_000)
    ]
    new_txn = txn("NEW", "06-01 10:30", merchant_region="Elsewhere")
    write_rows(tmp_path / "raw_transactions.parquet", history, schemas.TRANSACTIONS)
    write_rows(
        tmp_path / "new_transactions.parquet",
        [new_txn | {"delivered_at": at("06-02 00:00")}],
        schemas.DELIVERIES,
    )
    with measured(spark) as job_metrics:
        actual_df = models._new_features(spark, tmp_path)
    full_recompute_df = build_feature_table(transactions(spark, [*history, new_txn]))
    assert_same_rows(
        actual_df,
        full_recompute_df.where("transaction_id = 'NEW'").select(actual_df.columns),
    )
    assert job_metrics["shuffles"] < 200 * 2_000
