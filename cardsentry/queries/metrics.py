"""Evaluation metrics and alert threshold selection for the mart's scores. Unscored rows are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from cardsentry.functions.clock import month_label
from cardsentry.operators import dashboards, metrics, thresholds
from cardsentry.operators.mart import SCORE_COL
from cardsentry.queries.upstream import mart, scored_mart
from cardsentry.sources.inputs import COST_SCENARIOS

# Rule-based baseline that the model is compared against.
HOUSE_RULE = "is_out_of_region = 1 AND transaction_amt >= 100"


def confusion_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the confusion matrix and fraud-class metrics at threshold 0.5."""
    return metrics.confusion_metrics(
        scored_mart(spark, source_dir), _is_predicted_fraud()
    )


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support at threshold 0.5, plus accuracy and averages."""
    return metrics.classification_report(confusion_metrics(spark, source_dir))


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve."""
    return metrics.average_precision(scored_mart(spark, source_dir), SCORE_COL)


def approx_average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate average precision per month and overall, to within 0.005."""
    periods = explode(array(month_label("transaction_date"), lit("all")))
    scored_df = scored_mart(spark, source_dir).withColumn("period", periods)
    return metrics.approx_average_precision(scored_df, SCORE_COL, ["period"])


def precision_recall_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score threshold."""
    return metrics.precision_recall_curve(scored_mart(spark, source_dir), SCORE_COL)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at eight thresholds."""
    return metrics.threshold_sweep(scored_mart(spark, source_dir), SCORE_COL)


def gains_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize fraud by score percentile."""
    return metrics.gains_table(scored_mart(spark, source_dir), SCORE_COL)


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the model at threshold 0.5 with the baseline rule."""
    detectors = {"logistic": _is_predicted_fraud(), "rule": expr(HOUSE_RULE)}
    return metrics.compare_detectors(scored_mart(spark, source_dir), detectors)


def compare_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the model with the baseline rule at the threshold where their flag rates match."""
    scored_df = scored_mart(spark, source_dir)
    return thresholds.compare_matched(
        scored_df, SCORE_COL, "logistic_matched", "rule", expr(HOUSE_RULE)
    )


def matched_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact score thresholds for five target alert volumes."""
    return thresholds.thresholds_for_volumes(scored_mart(spark, source_dir), SCORE_COL)


def approx_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate score thresholds for five target alert volumes per home region."""
    return thresholds.approx_thresholds(
        scored_mart(spark, source_dir), SCORE_COL, "customer_home_region"
    )


def cost_optimal_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the minimum-cost alert threshold for each cost scenario, subject to review capacity."""
    scenarios_df = COST_SCENARIOS.read(spark, source_dir)
    return thresholds.find_min_cost_thresholds(
        scored_mart(spark, source_dir), SCORE_COL, scenarios_df
    )


def bootstrap_metric_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mart's precision and recall with bootstrap standard errors clustered by customer."""
    return dashboards.bootstrap_errors(mart(spark, source_dir))


def _is_predicted_fraud() -> Column:
    return col(SCORE_COL) >= metrics.DECISION_THRESHOLD
