"""Training and scoring for the production models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsentry.functions.numbers import flag
from cardsentry.operators.forest import (
    IsolationForest,
    anomaly_cutoff,
    fit_isolation_forest,
)
from cardsentry.operators.logistic import LogisticModel, fit_logistic
from cardsentry.operators.preparation import (
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    Encoding,
    Scaling,
)
from cardsentry.operators.splits import (
    IS_TRAIN,
    TEST_SHARE,
    class_sizes,
    allocate_test_counts,
    stratified_split,
)
from cardsentry.session import run_concurrently
from cardsentry.sources.scratch import materialize

MODEL_COLUMNS = ("transaction_id", "is_fraud", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS)


def store_model_columns(
    features_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize the model columns of features that are not yet persisted, since training scans them repeatedly."""
    return materialize(features_df.selectExpr(*MODEL_COLUMNS, *extra_cols))


@dataclass(frozen=True)
class Examples:
    """Feature rows that are valid model input, and the encoding that vectorizes them.

    ``sizes`` holds the row count per class, if already known.
    """

    rows: DataFrame
    encoding: Encoding
    sizes: dict[int, int] | None = None

    @classmethod
    def of(cls, features_df: DataFrame) -> "Examples":
        """Fit the encoding on a persisted feature table, reporting and dropping unusable rows."""
        encoding, class_counts = Encoding.fit(features_df)
        return cls(features_df.where(encoding.is_usable()), encoding, class_counts)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.sizes.values()) if self.sizes else self.rows.count()

    def where(self, condition: str) -> "Examples":
        """Filter the rows by ``condition``, keeping the same encoding."""
        return Examples(self.rows.where(condition), self.encoding)

    def split(self) -> tuple[DataFrame, "Examples"]:
        """Return all rows with a stratified ``split`` column ('train' or 'test'), and the training examples."""
        class_counts = self.sizes or class_sizes(self.rows)
        split_df = stratified_split(self.rows, sizes=class_counts)
        test_counts = allocate_test_counts(class_counts, TEST_SHARE)
        train_counts = {
            label: n - test_counts[label]
            for label, n in class_counts.items()
            if n > test_counts[label]
        }
        return split_df, Examples(split_df.where(IS_TRAIN), self.encoding, train_counts)

    def fit_scaling(self) -> Scaling:
        """Fit the feature scaling on these rows only."""
        return Scaling.fit(self.rows, self.encoding)

    def fit_logistic(self) -> LogisticModel:
        """Fit the feature scaling and a class-balanced logistic regression."""
        return fit_logistic(self.rows, self.fit_scaling(), sizes=self.sizes)

    def fit_forest(self) -> IsolationForest:
        """Fit the feature scaling and an isolation forest, without using labels."""
        return fit_isolation_forest(
            self.rows.drop("is_fraud"), self.fit_scaling(), n_rows=self.n_rows
        )

    def fit_both(self) -> tuple[LogisticModel, IsolationForest]:
        """Fit both models concurrently with shared feature scaling."""
        scaling = self.fit_scaling()
        logistic, forest = run_concurrently(
            self.rows.sparkSession,
            [
                lambda: fit_logistic(self.rows, scaling, sizes=self.sizes),
                lambda: fit_isolation_forest(
                    self.rows.drop("is_fraud"), scaling, n_rows=self.n_rows
                ),
            ],
        )
        return logistic, forest


def flag_anomalies(examples: Examples) -> DataFrame:
    """Score all rows with an isolation forest fitted on the training set, whose fraud rate sets the anomaly cutoff."""
    split_df, train_set = examples.split()
    score = train_set.fit_forest().score().alias("anomaly_score")
    scores_df = materialize(
        split_df.select("transaction_id", "is_fraud", "split", score)
    )
    cutoff = anomaly_cutoff(scores_df.where(IS_TRAIN), train_set.sizes)
    return scores_df.withColumns(
        {"cutoff": lit(cutoff), "is_anomaly": flag(col("anomaly_score") > cutoff)}
    )
