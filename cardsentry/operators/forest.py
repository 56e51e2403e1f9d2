"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate.

Training samples rows for all trees in one scan and shuffles each sample to the task that fits its tree. Scoring
broadcasts the fitted trees and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, sequence, struct
from pyspark.sql.pandas.types import to_arrow_schema

from cardsentry.errors import InsufficientTrainingDataError
from cardsentry.functions.draws import (
    DEFAULT_SEED,
    DeterministicRandom,
    oversampled_size,
)
from cardsentry.operators import isolation_trees
from cardsentry.operators.preparation import Scaling
from cardsentry.operators.ranking import quantiles
from cardsentry.schemas import DOUBLE, INT, build_schema
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import collect_bounded

# Pickle the tree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

N_TREES = 200
SAMPLE_SIZE = 256
# Each tree has at most 2 * sample_size - 1 nodes (511 by default), regardless of table size.
MAX_TREES = 5_000
# Scoring makes a few NumPy calls per node. Concatenating Arrow batches amortizes that overhead.
MAX_CONCURRENT_BATCHES = 4

NODE_SCHEMA = build_schema(tree_id=INT, node_id=INT, feature=INT, cut=DOUBLE, size=INT)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest, stored as a table of nodes whose split thresholds apply to inputs transformed by ``scaling``."""

    scaling: Scaling
    nodes: DataFrame

    def score(self) -> Column:
        """Return the anomaly score in (0, 1] for rows with valid inputs. Higher is more anomalous; 0.5 is neutral."""
        nodes_by_tree = self.nodes.groupBy("tree_id").agg(
            expr("collect_list(struct(node_id, feature, cut, size))")
        )
        trees = [
            {node_id: tuple(node) for node_id, *node in nodes}
            for _, nodes in sorted(collect_bounded(nodes_by_tree, MAX_TREES, "trees"))
        ]
        *_, sample_size = trees[0][1]
        if sample_size == 1:
            return lit(0.5)
        expected_total_length = len(trees) * isolation_trees.expected_depth(sample_size)
        broadcast_trees = self.nodes.sparkSession.sparkContext.broadcast(trees)
        numeric_columns = self.scaling.numbers()
        level_encodings = self.scaling.level_entries()
        make_feature_batch = isolation_trees.FeatureBatch
        path_lengths = isolation_trees.path_lengths

        @arrow_udf(DOUBLE)
        def anomaly_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch_group in batched(batches, MAX_CONCURRENT_BATCHES):
                inputs = [
                    field.to_numpy()
                    for field in pa.concat_arrays(batch_group).flatten()
                ]
                features = make_feature_batch(inputs, level_encodings)
                total_lengths = np.zeros(len(inputs[0]))
                for tree in broadcast_trees.value:
                    total_lengths += path_lengths(tree, features)
                yield pa.array(np.exp2(-total_lengths / expected_total_length))

        return anomaly_score(
            struct(*numeric_columns, *self.scaling.encoding.level_numbers())
        )


def fit_isolation_forest(
    df: DataFrame,
    scaling: Scaling,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> IsolationForest:
    """Fit a forest on rows with valid inputs and unique ids, ignoring labels. Passing ``n_rows`` avoids a count."""
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise InsufficientTrainingDataError(
            "there are no usable rows to grow a forest on"
        )
    candidates = _sample_tree_candidates(df, n_rows, n_trees, sample_size, seed)
    n_features = len(scaling.scales)
    grow = isolation_trees.grow
    node_schema = to_arrow_schema(NODE_SCHEMA)

    def grow_tree(tree_candidates: pa.Table) -> pa.Table:
        tree_id = tree_candidates["tree_id"][0].as_py()
        vectors = (
            tree_candidates.sort_by("draw")["vector"]
            .slice(0, sample_size)
            .combine_chunks()
        )
        nodes = grow(
            vectors.flatten().to_numpy().reshape(-1, n_features),
            np.random.default_rng([seed, tree_id]),
        )
        return pa.table(
            [[tree_id] * len(nodes), *map(list, zip(*nodes))], schema=node_schema
        )

    samples = candidates.select("tree_id", "draw", scaling.vector().alias("vector"))
    nodes = samples.groupBy("tree_id").applyInArrow(grow_tree, NODE_SCHEMA)
    return IsolationForest(scaling, materialize(nodes))


def anomaly_cutoff(training: DataFrame, class_counts: dict[int, int]) -> float:
    """Return the ``anomaly_score`` threshold that flags as many training rows as ``class_counts`` has fraud cases."""
    n_rows = sum(class_counts.values())
    return quantiles(
        training,
        "anomaly_score",
        [1 - Fraction(class_counts.get(1, 0), n_rows)],
        n_rows,
    )[0]


def _sample_tree_candidates(
    df: DataFrame, n_rows: int, n_trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Draw a uniform, oversampled set of candidate rows for each tree.

    Each round randomly assigns rows to as many buckets as they can fill, one per tree. A large table fills more
    buckets than there are trees, so most rows are dropped before the shuffle; a small table needs several rounds.
    """
    trees_per_round = max(1, int(n_rows / oversampled_size(sample_size)))
    rng = DeterministicRandom(seed, "transaction_id", "deal")
    return (
        df.withColumn(
            "deal", explode(sequence(lit(0), lit((n_trees - 1) // trees_per_round)))
        )
        .withColumn(
            "tree_id",
            col("deal") * trees_per_round + rng.integer("tree", 0, trees_per_round - 1),
        )
        .where(col("tree_id") < n_trees)
        .withColumn("draw", rng.bits("sample"))
    )
