"""Tests for logistic regression, checking the fit against a Newton solver and the scores against NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cardsentry.errors import MissingDataError, InsufficientTrainingDataError
from cardsentry.operators import logistic
from cardsentry.operators.logistic import Scorecard, fit_logistic
from cardsentry.operators.mart import with_scores
from cardsentry.operators.newton import Design
from cardsentry.operators.preparation import Encoding, Scaling
from cardsentry.sources.model_store import load_logistic, save_logistic
from tests import brute_force
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.work import measured


@pytest.fixture(scope="module")
def model(examples):
    return examples.fit_logistic()


def collect_inputs_and_scores(df, model) -> list[np.ndarray]:
    rows = df.select(model.scaling.vector(), "is_fraud", model.score()).collect()
    return [np.array(column) for column in zip(*rows)]


def test_fit_converges_to_minimum_loss(examples, model):
    inputs, labels, _ = collect_inputs_and_scores(examples.rows, model)
    min_loss = brute_force.logistic_objective(
        inputs, labels, brute_force.newton_logistic(inputs, labels)
    )
    fitted_loss = brute_force.logistic_objective(
        inputs, labels, np.array([model.intercept, *model.coefficients])
    )
    assert model.converged
    assert min_loss <= fitted_loss <= 1.001 * min_loss


def test_scores_match_numpy_with_unseen_levels(examples, model):
    df = examples.rows.withColumn(
        "card_type", expr("IF(is_late_night = 1, 'never seen', card_type)")
    )
    inputs, _, scores = collect_inputs_and_scores(df, model)
    assert scores == pytest.approx(
        1 / (1 + np.exp(-model.intercept - inputs @ model.coefficients)), abs=1e-9
    )


def test_terms_are_listed_in_vector_order(spark, model):
    terms = model.terms(spark).orderBy("position").collect()
    assert tuple(terms[0]) == (0, "intercept", 0.0, 1.0, model.intercept)
    assert [terms[1].term, terms[9].term, terms[10].term] == [
        "transaction_amt",
        "is_late_night",
        "card_type_",
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    with pytest.raises(MissingDataError):
        load_logistic(spark, tmp_path)
    save_logistic(spark, model, tmp_path)
    assert load_logistic(spark, tmp_path) == model


def test_fit_reports_non_convergence_at_max_iterations(examples, model, caplog):
    assert not fit_logistic(examples.rows, model.scaling, max_iterations=2).converged
    assert "did not converge" in caplog.text


@pytest.mark.parametrize("kept", ["false", "is_fraud = 0"])
def test_fit_raises_on_empty_or_single_class_input(examples, kept):
    with pytest.raises(InsufficientTrainingDataError):
        examples.where(kept).fit_logistic()


def test_scorecard_rounds_scores_and_handles_extreme_values(spark):
    df = create_df(spark, "x double", [(-1e300,), (0.0,), (1.0,), (1e300,), (None,)])
    assert_same_rows(
        with_scores(df, Scorecard(0.0, {"x": 1}, threshold=0.5)),
        [
            (-1e300, 0.0, 0),
            (0.0, 0.5, 1),
            (1.0, 0.731058579, 1),
            (1e300, 1.0, 1),
            (None, None, 0),
        ],
    )


def test_large_table_fit_uses_few_scans_without_copying_input(spark):
    columns = (
        "id % 100 AS x",
        "string(id % 3) AS kind",
        "bigint(pmod(hash(id), 1000) < id % 100) AS is_fraud",
    )
    df = spark.range(600_000).selectExpr(*columns)
    scaling = Scaling.fit(df, Encoding(None, ["x"], {"kind": ["0", "1"]}))
    with measured(spark) as job_metrics:
        assert fit_logistic(df, scaling).converged
    assert job_metrics["wrote"] < 150_000 and job_metrics["read"] < 8 * 600_000


def test_uncached_fit_converges_to_minimum_loss_from_poor_warm_start(
    examples, model, monkeypatch
):
    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(logistic, "START_ROWS_PER_CLASS", 300)
    fitted = fit_logistic(examples.rows, model.scaling)
    inputs, labels, _ = collect_inputs_and_scores(examples.rows, fitted)
    min_loss = brute_force.logistic_objective(
        inputs, labels, brute_force.newton_logistic(inputs, labels)
    )
    fitted_loss = brute_force.logistic_objective(
        inputs, labels, np.array([fitted.intercept, *fitted.coefficients])
    )
    assert fitted.converged and fitted_loss == pytest.approx(min_loss, rel=1e-5)
    assert not fit_logistic(examples.rows, model.scaling, max_iterations=1).converged


def test_uncached_fit_passes_single_array_column_to_map_in_arrow(spark, monkeypatch):
    columns = (
        "id % 100 AS x",
        "string(id % 3) AS kind",
        "bigint(pmod(hash(id), 300) < id % 100) AS is_fraud",
    )
    df = spark.range(2_000).selectExpr(*columns)
    scaling = Scaling.fit(df, Encoding(None, ["x"], {"kind": ["0", "1"]}))
    cached_fit = fit_logistic(df, scaling)
    column_counts = set()
    map_in_arrow = type(df).mapInArrow

    def map_in_arrow_spy(input_df, *args):
        column_counts.add(len(input_df.columns))
        return map_in_arrow(input_df, *args)

    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(type(df), "mapInArrow", map_in_arrow_spy)
    assert fit_logistic(df, scaling).coefficients == pytest.approx(
        cached_fit.coefficients, abs=0.005
    )
    assert column_counts == {1}


def test_resampling_hard_examples_reduces_full_table_scans(spark, monkeypatch):
    x_expr = "IF(id % 100 = 0, 8, 0) + id % 7"
    label_expr = f"bigint(pmod(hash(id), 10000) < 10000 / (1 + exp(11 - ({x_expr})))) AS is_fraud"
    df = spark.range(400_000).selectExpr(
        f"{x_expr} AS x", "string(id % 3) AS kind", label_expr
    )
    scaling = Scaling.fit(df, Encoding(None, ["x"], {"kind": ["0", "1"]}))
    minimize = Design.minimize
    solver_results = []

    def minimize_spy(design, *args):
        solver_results.append(minimize(design, *args))
        return solver_results[-1]

    monkeypatch.setattr(logistic, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(logistic, "START_ROWS_PER_CLASS", 300)
    monkeypatch.setattr(Design, "minimize", minimize_spy)
    assert fit_logistic(df, scaling).converged
    assert solver_results[-1][0].iterations <= 2
