"""Quality filtering with two fixed rules and gradient-boosted trees trained on labelled documents."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64
from pyspark.sql.types import BooleanType

from cardsentry.llm.boosting import BoostedTrees, NewtonBooster
from cardsentry.llm.rows import with_struct_fields
from cardsentry.llm.text_statistics import (
    FEATURES,
    STATISTICS_SCHEMA,
    describe,
    feature_matrix,
    quality_labels,
    with_statistics,
)
from cardsentry.llm.workers import map_batches, utf8_text
from cardsentry.schemas import DOUBLE, build_schema

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_SCORE = 0.5
MAX_TRAINING_ROWS = 20_000

# Force the score to be non-increasing (-1) or non-decreasing (1) in these features, regardless of label noise.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "exclamation_share": -1,
    "top_word_share": -1,
    "repeat_share": -1,
    "duplicate_line_share": -1,
    "distinct_word_share": 1,
}

_QUALITY_RESULT_SCHEMA = build_schema(
    *STATISTICS_SCHEMA, base_failed=BooleanType(), tree_score=DOUBLE, kept=BooleanType()
)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    booster: NewtonBooster = NewtonBooster(),
) -> BoostedTrees:
    """Fit trees to ``labels.quality`` on a deterministic random sample of at most ``max_rows`` labelled documents.

    Only the sampled texts are analysed, and no text is shuffled. Training rows are deduplicated. With no labels,
    every score is 0.5, so the trees reject nothing at the default threshold.
    """
    if unknown := set(constraints) - set(FEATURES):
        raise ValueError(f"there are no features named {sorted(unknown)}")
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        quality_labels(labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_rows)
    )
    train_df = with_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    deduplicated_df = train_df.select("doc_id", "label", "features").distinct()
    sample = deduplicated_df.orderBy(sample_key, "features").limit(max_rows).toArrow()
    vectors = feature_matrix(sample["features"].combine_chunks())
    return booster.fit(
        vectors,
        sample["label"].to_numpy(),
        [constraints.get(name, 0) for name in FEATURES],
    )


def evaluate_quality(
    docs: DataFrame, trees: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add text statistics and the ``base_failed``, ``tree_score`` and ``kept`` columns in a single pass.

    A text fails the base rules if it has fewer than ten words (including null and empty texts) or over 20% of its
    words are in repeated runs. Other texts are kept if they score at least ``min_score``. Document IDs are not used.
    """

    def evaluate_batch(texts: pa.Array) -> Iterator[dict]:
        batch_stats = [describe(text.as_py()) for text in texts]
        scores = trees.probability(
            np.reshape(
                [stats["features"] for stats in batch_stats], (-1, len(FEATURES))
            )
        )
        for stats, score in zip(batch_stats, scores.tolist()):
            failed = (
                stats["n_words"] < MIN_WORDS
                or 100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
            )
            yield stats | {
                "base_failed": failed,
                "tree_score": score,
                "kept": not failed and score >= min_score,
            }

    return with_struct_fields(
        docs, map_batches(evaluate_batch, _QUALITY_RESULT_SCHEMA, utf8_text())
    )


def drop_low_quality(
    docs: DataFrame, trees: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    packed_df = docs.select(struct("*").alias("row"), "text")
    return evaluate_quality(packed_df, trees, min_score).where("kept").select("row.*")
