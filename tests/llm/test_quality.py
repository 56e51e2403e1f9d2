"""Tests for text statistics, the boosted quality rules and the Fourier-feature classifier."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.llm.boosting import NewtonBooster
from cardsentry.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    fit_isotonic_curve,
)
from cardsentry.llm.quality_rules import (
    drop_low_quality,
    fit_quality_trees,
    evaluate_quality,
)
from cardsentry.llm.text_statistics import with_statistics
from cardsentry.sources.scratch import materialize
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import documents, junk, edge_case_rows, prose, words

# Every fourth document is low quality. Documents with doc_id >= 200 are unlabelled.
TEXTS = [(n, (prose if n % 4 else junk)(n, 20 + n % 150)) for n in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS + edge_case_rows())


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (-1, None), (1, 1), (0, 1), (10**9, 0)]
    return create_df(
        spark,
        "doc_id long, quality int",
        [(n, int(n % 4 > 0)) for n in range(200)] + edge_case_labels,
    )


@pytest.fixture(scope="module")
def trees(docs, labels):
    return fit_quality_trees(docs, labels, max_rows=150)


def test_statistics_match_reference_implementation(spark):
    repetitive_texts = [
        "a a a a a a",
        "a b c d e x a b c d e f",
        "a b a b a b a c",
        "x #*$ <%&|>\n" * 3,
        "A b c d e a b c d e",
    ]
    rows = edge_case_rows() + list(enumerate(repetitive_texts))
    stats_df = with_statistics(documents(spark, rows))
    counts_df = stats_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        counts_df, [(doc_id, *plain.base_statistics(text)) for doc_id, text in rows]
    )


def test_base_rules_at_threshold_boundaries(spark, trees):
    def make_repetitive_text(n_words: int) -> str:
        return " ".join(
            words(1, 5) + [f"w{n}" for n in range(n_words - 10)] + words(1, 5)
        )

    rows = enumerate(
        [prose(1, 9), prose(1, 10), make_repetitive_text(49), make_repetitive_text(50)]
    )
    results = (
        evaluate_quality(documents(spark, rows), trees).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in results] == [True, False, True, False]
    assert not any(row.kept for row in results if row.base_failed)


def test_trees_drop_only_low_quality_documents_including_unlabelled(docs, trees):
    expected_df = docs.where("doc_id % 4 > 0 OR doc_id IN (-8, -9) OR doc_id IS NULL")
    assert_same_rows(drop_low_quality(docs, trees), expected_df)


def test_only_base_rules_apply_without_training_data(docs, labels):
    untrained_model = fit_quality_trees(docs.limit(0), labels)
    assert (
        evaluate_quality(docs, untrained_model)
        .where("kept = base_failed OR tree_score != 0.5")
        .isEmpty()
    )
    assert evaluate_quality(docs.limit(0), untrained_model).isEmpty()


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    rows = rng.random((2_000, 3))
    labels = (
        np.sin(9 * rows[:, 0]) + rows[:, 0] - 2 * rows[:, 1] + np.sin(9 * rows[:, 2])
        > -0.3
    ).astype(float)
    constrained, unconstrained = (
        NewtonBooster().fit(rows, labels, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )

    def compute_log_odds_deltas(model, feature: int) -> np.ndarray:
        sweep_inputs = [
            np.where(np.arange(3) == feature, value, rows[:100])
            for value in np.linspace(0, 1, 50)
        ]
        return np.diff([model.log_odds(batch) for batch in sweep_inputs], axis=0)

    assert (
        compute_log_odds_deltas(constrained, 0).min() >= -1e-12
        and compute_log_odds_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_log_odds_deltas(constrained, 2).min() < -0.1
        and compute_log_odds_deltas(unconstrained, 0).min() < -0.1
    )
    assert ((unconstrained.probability(rows) >= 0.5) == labels).mean() > 0.97


def test_vectorized_scoring_matches_recursive_tree_traversal(trees):
    def get_leaf_value(tree: int, row: np.ndarray, node: int = 1) -> float:
        if node >= 16:
            return trees.leaf_value[tree, node - 16]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + int(row[trees.feature[tree, node]] > trees.threshold[tree, node]),
        )

    rows = np.random.default_rng(0).random((20, 12))
    expected = [
        trees.base_log_odds + sum(get_leaf_value(tree, row) for tree in range(60))
        for row in rows
    ]
    assert trees.log_odds(rows) == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rows = np.random.default_rng(0).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=1).of(rows)[:, :-1]
    kernel = np.exp(-(((rows[:, None] - rows) / scales) ** 2).sum(2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(3, 6)), min_size=1, max_size=8)
)
def test_isotonic_curve_matches_minimax_formula(points):
    def pooled_mean(first: int, last: int) -> float:
        return np.divide(*np.sum(points[first : last + 1], axis=0))

    indices = range(len(points))
    expected = [
        max(
            min(pooled_mean(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert np.interp(
        indices, *fit_isotonic_curve((i, *points[i]) for i in indices)
    ) == pytest.approx(expected)


def test_classifier_matches_closed_form_ridge_solution_and_generalises(docs, labels):
    stats_df = materialize(with_statistics(docs).drop("text"))
    classifier = fit_quality_classifier(stats_df, labels)
    scored = (
        classifier.with_scores(stats_df)
        .select("doc_id", "score", "features")
        .toPandas()
    )
    train = scored[scored.doc_id.between(0, 199)]
    held_out = scored[scored.doc_id >= 200]
    features = classifier.features.of(np.stack(train.features))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.01 * np.eye(257), features.T @ (train.doc_id % 4 > 0)
    )
    assert classifier.weights == pytest.approx(expected_weights, abs=1e-6)
    assert ((held_out.score >= 0.3) == (held_out.doc_id % 4 > 0)).mean() >= 0.98
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()


def test_classifier_returns_neutral_score_without_training_data(docs, labels):
    stats_df = with_statistics(docs.limit(3))
    classifier = fit_quality_classifier(stats_df.limit(0), labels)
    assert {row.score for row in classifier.with_scores(stats_df).collect()} == {0.5}
    assert classifier.with_scores(stats_df.limit(0)).isEmpty()
