"""Tests for isolation forest structure and scoring, using row-by-row tree traversal as a reference."""

from collections import defaultdict

import numpy as np
import pytest

from cardsentry.errors import InsufficientTrainingDataError
from cardsentry.operators import isolation_trees
from cardsentry.operators.forest import (
    NODE_SCHEMA,
    IsolationForest,
    fit_isolation_forest,
)
from cardsentry.operators.preparation import Encoding, Scaling
from cardsentry.sources.model_store import load_forest, save_forest
from cardsentry.sources.small import create_local_df
from tests import brute_force
from tests.builders import create_df
from tests.compare import assert_same_rows

UNSCALED_X = Scaling(Encoding(None, ["x"], {}), [0.0], [1.0])


@pytest.fixture(scope="module")
def forest(examples):
    return examples.fit_forest()


@pytest.fixture(scope="module")
def trees(forest):
    nodes_by_tree = defaultdict(dict)
    for node in forest.nodes.collect():
        nodes_by_tree[node.tree_id][node.node_id] = node
    return nodes_by_tree


def test_trees_are_well_formed(trees):
    assert sorted(trees) == list(range(200))
    for tree in trees.values():
        assert tree[1].size == 256 and max(tree) < 512
        for node_id, node in tree.items():
            assert node.size >= 1 and (node.feature is None) == (node.cut is None) == (
                2 * node_id not in tree
            )
            assert (
                node.feature is None
                or node.size == tree[2 * node_id].size + tree[2 * node_id + 1].size
            )


def test_scores_match_reference_tree_traversal(examples, forest, trees):
    def path_length(tree, vector):
        node_id = 1
        while tree[node_id].feature is not None:
            node_id = 2 * node_id + (
                vector[tree[node_id].feature - 1] > tree[node_id].cut
            )
        return int(np.log2(node_id)) + isolation_trees.expected_depth(
            tree[node_id].size
        )

    for vector, score in examples.rows.select(
        forest.scaling.vector(), forest.score()
    ).take(60):
        mean_path_length = np.mean(
            [path_length(tree, vector) for tree in trees.values()]
        )
        assert score == pytest.approx(
            2 ** (-mean_path_length / isolation_trees.expected_depth(256))
        )


def test_unsupervised_scores_detect_fraud(examples, forest):
    scores, labels = zip(*examples.rows.select(forest.score(), "is_fraud").collect())
    assert brute_force.average_precision(scores, labels) > 10 * np.mean(labels)


def test_forest_is_independent_of_row_order_and_round_trips(
    spark, examples, forest, tmp_path
):
    save_forest(
        spark,
        fit_isolation_forest(examples.rows.repartition(5), forest.scaling),
        tmp_path,
    )
    loaded = load_forest(spark, tmp_path)
    assert loaded.scaling == forest.scaling
    assert_same_rows(loaded.nodes, forest.nodes)


def test_single_tree_scores_match_hand_computed_values(spark):
    nodes_df = create_local_df(
        spark,
        [(0, 1, 1, 0.5, 4), (0, 2, None, None, 1), (0, 3, None, None, 3)],
        NODE_SCHEMA,
    )
    scored_df = create_df(spark, "x double", [(0.5,), (0.6,)]).select(
        "x", IsolationForest(UNSCALED_X, nodes_df).score()
    )
    assert dict(scored_df.collect()) == pytest.approx(
        {0.5: 0.687744, 0.6: 0.437660}, abs=1e-6
    )


def test_full_tree_indexes_all_256_leaves():
    splits = {node_id: (node_id.bit_length(), 0.5, None) for node_id in range(1, 256)}
    leaves = {256 + leaf: (None, None, leaf + 1) for leaf in range(256)}
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[None, :], axis=0).astype(float)
    expected = [8 + isolation_trees.expected_depth(leaf + 1) for leaf in range(256)]
    assert (
        isolation_trees.path_lengths(
            splits | leaves, isolation_trees.FeatureBatch(list(bits), [])
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("n_rows", [1, 5])
def test_identical_rows_produce_root_only_trees(spark, n_rows):
    df = create_df(
        spark,
        "transaction_id string, x double",
        [(f"T{index}", 1.0) for index in range(n_rows)],
    )
    forest = fit_isolation_forest(df, UNSCALED_X, n_trees=2)
    assert_same_rows(
        forest.nodes, [(tree_id, 1, None, None, n_rows) for tree_id in range(2)]
    )
    assert df.select(forest.score()).first()[0] == pytest.approx(0.5)


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(InsufficientTrainingDataError):
        fit_isolation_forest(
            create_df(spark, "transaction_id string, x double", []), UNSCALED_X
        )
