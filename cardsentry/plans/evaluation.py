"""Compare logistic regression with an isolation forest on a held-out test set.

At their default thresholds the two models flag very different numbers of rows, so their precision and recall are
not comparable. The logistic model is therefore also evaluated at the threshold matching the forest's flag rate.
"""

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from cardsentry.functions.literals import lookup_by_label
from cardsentry.operators import metrics
from cardsentry.operators.forest import anomaly_cutoff
from cardsentry.operators.mart import SCORE_COL
from cardsentry.operators.splits import IS_TEST, IS_TRAIN
from cardsentry.operators.thresholds import find_matching_threshold
from cardsentry.plans.training import Examples
from cardsentry.schemas import LONG, TEXT, build_schema
from cardsentry.session import run_concurrently
from cardsentry.sources.outputs import VersionedOutput
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import log_report, create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Evaluation results for both models: per-row scores with their ``split``, thresholds and average precision."""

    scores: DataFrame
    training_sizes: dict[int, int]
    forest_cutoff: float
    matched_threshold: float
    pr_auc: dict[str, float]

    @property
    def held_out(self) -> DataFrame:
        """The test set, which was not used to fit the scaler or the models."""
        return self.scores.where(IS_TEST)

    def detectors(self) -> dict[str, Column]:
        """Return each detector's flag predicate, keyed by name."""
        return {
            "logistic": col(SCORE_COL) >= metrics.DECISION_THRESHOLD,
            "forest": col("anomaly_score") > self.forest_cutoff,
            "logistic_matched": col(SCORE_COL) >= self.matched_threshold,
        }

    @cached_property
    def _tallies(self) -> DataFrame:
        """Test set metrics for every detector and sweep threshold, computed once and shared by all reports."""
        sweep_detectors = {
            str(threshold): col(SCORE_COL) >= threshold
            for threshold in metrics.SWEEP_THRESHOLDS
        }
        metrics_df = metrics.compute_detector_metrics(
            self.held_out, self.detectors() | sweep_detectors
        )
        return create_local_df(
            self.scores.sparkSession, metrics_df.collect(), metrics_df.schema
        )

    @property
    def outcomes(self) -> DataFrame:
        """Each detector's confusion matrix counts and rates on the test set."""
        return self._tallies.where(col("model").isin(*self.detectors()))

    def comparison(self) -> DataFrame:
        """Return one row per detector with its threshold, confusion matrix counts, rates and average precision."""
        thresholds = {
            "logistic": metrics.DECISION_THRESHOLD,
            "forest": self.forest_cutoff,
            "logistic_matched": self.matched_threshold,
        }
        pr_auc = self.pr_auc | {"logistic_matched": self.pr_auc["logistic"]}
        return self.outcomes.select(
            "model",
            lit(sum(self.training_sizes.values())).cast("long").alias("n_train"),
            expr("tn + fp + fn + tp AS n_test"),
            expr("tp + fn AS test_fraud"),
            lookup_by_label("model", thresholds, "double").alias("threshold"),
            *metrics.OUTCOMES,
            *metrics.RATES,
            lookup_by_label("model", pr_auc, "double").alias("pr_auc"),
        )

    def classification_reports(self) -> DataFrame:
        """Return the per-class classification report for each detector."""
        return metrics.classification_report(self.outcomes, ["model"])

    def threshold_sweep(self) -> DataFrame:
        """Return the logistic model's flag rate, precision and recall at each sweep threshold."""
        sweep_df = self._tallies.where(~col("model").isin(*self.detectors()))
        return sweep_df.select(
            col("model").cast("double").alias("threshold"),
            *metrics.round_metrics(*metrics.RATES),
        )

    def split_summary(self) -> DataFrame:
        """Return the row count, fraud count and fraud rate of each split."""
        test_counts = self.outcomes.first()
        n_train = sum(self.training_sizes.values())
        n_test = test_counts.tn + test_counts.fp + test_counts.fn + test_counts.tp
        sizes = [
            ("train", n_train, self.training_sizes[1]),
            ("test", n_test, test_counts.tp + test_counts.fn),
        ]
        counts_df = create_local_df(
            self.scores.sparkSession,
            sizes,
            build_schema(split=TEXT, n=LONG, n_fraud=LONG),
        )
        return counts_df.selectExpr("*", "n_fraud / n AS fraud_rate")

    def keep_reports(self, report_dir: str) -> dict[str, DataFrame]:
        """Write each report as Parquet under ``report_dir``, log it, and return the saved tables by name."""
        spark = self.scores.sparkSession
        reports = {
            "model_comparison": self.comparison(),
            "classification_reports": self.classification_reports(),
            "threshold_sweep": self.threshold_sweep(),
            "split_summary": self.split_summary(),
        }

        def save_report(name: str) -> DataFrame:
            report_df = reports[name]
            path = VersionedOutput(spark, report_dir, name).replace(
                report_df.write.parquet
            )
            saved_df = spark.read.schema(report_df.schema).parquet(path)
            log_report(log, name, saved_df)
            return saved_df

        return dict(
            zip(
                reports,
                run_concurrently(
                    spark, [partial(save_report, name) for name in reports]
                ),
            )
        )


def evaluate_models(examples: Examples) -> Evaluation:
    """Split the examples, fit the scaler and both models on the training set, and score all rows."""
    df, train_set = examples.split()
    logistic, forest = train_set.fit_both()
    scored_df = df.select(
        "is_fraud",
        logistic.score().alias(SCORE_COL),
        forest.score().alias("anomaly_score"),
        "split",
    )
    scores = materialize(scored_df, partition_by=["split"])
    test_df = scores.where(IS_TEST)
    n_test = examples.n_rows - train_set.n_rows

    def find_thresholds() -> tuple[float, float]:
        cutoff = anomaly_cutoff(scores.where(IS_TRAIN), train_set.sizes)
        return cutoff, find_matching_threshold(
            test_df, SCORE_COL, col("anomaly_score") > cutoff
        )

    jobs = [find_thresholds, partial(ranking_quality, test_df, n_test)]
    thresholds, pr_auc = run_concurrently(scores.sparkSession, jobs)
    return Evaluation(scores, train_set.sizes, *thresholds, pr_auc)


def ranking_quality(scores: DataFrame, n_rows: int | None = None) -> dict[str, float]:
    """Return the average precision of the 'logistic' and 'forest' scores. Pass ``n_rows`` to skip a count."""
    unpivoted_df = scores.selectExpr(
        "is_fraud", f"{SCORE_COL} AS logistic", "anomaly_score AS forest"
    ).unpivot("is_fraud", ["logistic", "forest"], "model", "score")
    pr_auc_df = metrics.average_precision(
        unpivoted_df, "score", ["model"], n_rows and 2 * n_rows
    ).select("model", "pr_auc")
    return {"logistic": 0.0, "forest": 0.0} | dict(pr_auc_df.collect())
