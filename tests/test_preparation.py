"""Tests for feature encoding, scaling, stratified splits and class weights."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from cardsentry.errors import SizeLimitExceededError
from cardsentry.operators import preparation, splits
from cardsentry.operators.preparation import Encoding, Scaling
from cardsentry.plans.training import Examples
from cardsentry.sources.model_store import load_scaling, save_scaling
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.work import measured


def make_labelled_df(spark, n_legitimate: int, n_fraud: int, partitions: int = 3):
    df = spark.range(0, n_legitimate + n_fraud, 1, partitions)
    return df.selectExpr(
        "concat('T', id) AS transaction_id",
        f"bigint(id >= {n_legitimate}) AS is_fraud",
        "id",
    )


def test_category_levels_are_sorted_and_fixed_at_fit_time(spark):
    levels = preparation.category_levels(
        create_df(spark, "kind string", [("b",), ("a",), ("b",), (None,)]), ["kind"]
    )
    encoded_df = create_df(
        spark, "kind string", [("a",), ("b",), ("z",), (None,)]
    ).select("kind", preparation.one_hot(levels), preparation.unseen_count(levels))
    assert_same_rows(
        encoded_df,
        [("a", [1, 0], 0), ("b", [0, 1], 0), ("z", [0, 0], 1), (None, [0, 0], 0)],
    )


def test_high_cardinality_category_is_encoded_fitted_and_scored(spark):
    numeric_exprs = [
        f"double(id % {modulus}) AS {name}"
        for modulus, name in enumerate(preparation.NUMERIC_INPUTS, 2)
    ]
    category_exprs = (
        "'Debit' AS card_type",
        "lpad(id % 5000, 4, '0') AS merchant_category",
        "string(NULL) AS product_line",
    )
    examples = Examples.of(
        make_labelled_df(spark, 5_500, 500).selectExpr(
            "*", *numeric_exprs, *category_exprs
        )
    )
    model, forest = examples.fit_both()
    assert len(model.coefficients) == 9 + 1 + 5_000
    columns = (
        examples.encoding.vector(),
        model.scaling.vector(),
        model.score(),
        forest.score(),
    )
    unscaled, scaled, score, anomaly_score = (
        examples.rows.where("id = 4321").select(*columns).first()
    )
    assert np.flatnonzero(unscaled[9:]).tolist() == [0, 1 + 4_321]
    assert scaled == pytest.approx(
        (np.array(unscaled) - model.scaling.centers) / model.scaling.scales
    )
    assert score == pytest.approx(
        1 / (1 + np.exp(-model.intercept - np.dot(scaled, model.coefficients)))
    )
    assert 0 < anomaly_score < 1


def test_exceeding_max_levels_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_LEVELS", 1_000)
    with pytest.raises(SizeLimitExceededError):
        preparation.category_levels(
            spark.range(preparation.MAX_LEVELS + 1).selectExpr("string(id) AS kind"),
            ["kind"],
        )


def test_scaling_uses_population_stddev_and_round_trips(spark, tmp_path):
    df = create_df(
        spark,
        "x double, fixed double, kind string, blank string",
        [(1, 0.1, "a", None), (3, 0.1, "a", None)],
    )
    scaling = Scaling.fit(
        df, Encoding(None, ["x", "fixed"], {"kind": ["a", "unseen"], "blank": []})
    )
    assert_same_rows(
        df.select(scaling.vector()), [([-1.0, 0.0, 0.0, 0.0],), ([1.0, 0.0, 0.0, 0.0],)]
    )
    assert scaling.without(["x", "kind"]).centers == [0.1]
    save_scaling(spark, scaling, tmp_path)
    assert load_scaling(spark, tmp_path) == scaling


def test_scaling_fit_uses_one_scan(spark):
    df = spark.range(1_000).selectExpr("id AS x", "string(id % 4) AS kind")
    with measured(spark) as job_metrics:
        scaling = Scaling.fit(df, Encoding(None, ["x"], {"kind": ["0"]}))
    assert scaling.centers == [499.5, 0.25] and job_metrics["read"] == 1_000


@settings(database=None)
@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_allocated_counts_sum_to_test_size_and_preserve_class_proportions(
    n_legitimate, n_fraud
):
    class_sizes = {0: n_legitimate, 1: n_fraud}
    test_counts = splits.allocate_test_counts(class_sizes, Fraction(3, 10))
    n_rows = n_legitimate + n_fraud
    n_test = sum(test_counts.values())
    assert 0 <= 10 * n_test - 3 * n_rows < 10
    assert all(
        abs(test_counts[label] - Fraction(n_test * class_sizes[label], n_rows)) < 1
        for label in class_sizes
    )


def test_allocation_tie_break_favors_legitimate_class():
    assert splits.allocate_test_counts({0: 1, 1: 1}, Fraction(3, 10)) == {0: 1, 1: 0}


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    split_df = splits.stratified_split(make_labelled_df(spark, 900, 100))
    assert_same_rows(
        splits.split_summary(split_df),
        [("train", 700, 70, 0.1), ("test", 300, 30, 0.1)],
    )
    assert_same_rows(
        split_df,
        splits.stratified_split(
            make_labelled_df(spark, 900, 100, partitions=7).orderBy(desc("id"))
        ),
    )
    assert split_df.where("split = 'test' AND id < 450").count() == pytest.approx(
        135, abs=30
    )


def test_stratified_split_is_exact_on_large_input(spark):
    summary_df = splits.split_summary(
        splits.stratified_split(make_labelled_df(spark, 990_000, 10_000))
    )
    assert_same_rows(
        summary_df.select("split", "n", "n_fraud"),
        [("train", 700_000, 7_000), ("test", 300_000, 3_000)],
    )


def test_stratified_split_allows_tiny_class_with_no_test_rows(spark):
    summary_df = splits.split_summary(
        splits.stratified_split(make_labelled_df(spark, 9, 1))
    )
    assert_same_rows(
        summary_df.select("split", "n", "n_fraud"), [("train", 7, 1), ("test", 3, 0)]
    )


@pytest.mark.parametrize("n_legitimate, n_fraud", [(503, 42), (11, 3)])
def test_fold_sizes_differ_by_at_most_one(spark, n_legitimate, n_fraud):
    fold_counts_df = (
        splits.stratified_folds(make_labelled_df(spark, n_legitimate, n_fraud), 5)
        .groupBy("is_fraud", "fold")
        .count()
    )
    fold_sizes = {
        (label, fold): count for label, fold, count in fold_counts_df.collect()
    }
    for label, total in enumerate((n_legitimate, n_fraud)):
        assert {fold_sizes.get((label, fold), 0) for fold in range(5)} == {
            total // 5,
            total // 5 + 1,
        }


def test_balanced_weights(spark):
    df = make_labelled_df(spark, 8, 2)
    weights_df = df.select(
        "is_fraud", splits.balanced_weight(splits.class_sizes(df))
    ).distinct()
    assert_same_rows(weights_df, [(0, 0.625), (1, 2.5)])


def test_scaling_pools_uneven_category_groups_without_precision_loss(spark):
    columns = (
        "1e9D + id % 7 + int(sqrt(id)) AS x",
        "0.1D AS fixed",
        "string(int(sqrt(id))) AS kind",
    )
    df = spark.range(1_000).selectExpr(*columns, "string(nullif(id % 3, 0)) AS other")
    scaling = Scaling.fit(
        df, Encoding(None, ["x", "fixed"], {"kind": ["2"], "other": ["1"]})
    )
    x = np.array([row.x for row in df.collect()])
    assert scaling.centers == [pytest.approx(x.mean(), abs=1e-6), 0.1, 0.005, 0.333]
    assert scaling.scales[:2] == [pytest.approx(x.std(), rel=1e-7), 1.0]
