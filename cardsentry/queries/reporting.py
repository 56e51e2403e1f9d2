"""Publishing, dashboard and analyst queries for the mart scored with the baseline scorecard."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry import tables
from cardsentry.operators import access, dashboards, mart, patterns
from cardsentry.plans import layers
from cardsentry.queries import upstream
from cardsentry.sources.csv_export import export_csv, read_export
from cardsentry.sources.inputs import CUSTOMERS, REGION_GRANTS, TRANSACTIONS
from cardsentry.sources.scratch import scratch_path


def mart_supplied_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart using the baseline scorecard, without training a model."""
    scored_df = upstream.mart(spark, source_dir)
    return layers.publish_mart(
        upstream.create_temp_warehouse(spark), scored_df, upstream.BASELINE_SCORECARD
    )


def export_mart_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the mart as CSV, and return the rows read back from the files."""
    export_dir = scratch_path(spark, "exports")
    export_csv(upstream.mart(spark, source_dir), export_dir, tables.MART.name)
    return read_export(spark, export_dir, tables.MART.name, tables.MART.schema)


def mart_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the counts and rates of flagged and fraudulent transactions."""
    return mart.mart_summary(upstream.mart(spark, source_dir))


def dashboard_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the published mart's fraud rate, precision and recall over a cube of four dimensions."""
    return dashboards.measure_cube(upstream.published_mart(spark, source_dir))


def south_role_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mart rows visible to the South region analyst role."""
    return access.SOUTH_REGION_ANALYST.expose(
        upstream.published_mart(spark, source_dir)
    )


def user_scoped_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's dashboard measures over the regions they have access to."""
    return access.user_scoped_measures(
        upstream.mart(spark, source_dir), REGION_GRANTS.read(spark, source_dir)
    )


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily fraud and alert totals and rolling 7-day measures per home region."""
    return dashboards.daily_trend(upstream.mart(spark, source_dir))


def daily_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 customers by fraud score for each day."""
    return dashboards.review_queue(upstream.mart(spark, source_dir))


def alert_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the feature contributions for each alert."""
    return mart.explain_alerts(
        upstream.mart(spark, source_dir), upstream.BASELINE_SCORECARD
    )


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each customer's alerts, fraud and spending relative to their average in the customer table."""
    return dashboards.customer_risk_profile(
        upstream.mart(spark, source_dir), CUSTOMERS.read(spark, source_dir)
    )


def approx_customers_affected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts of active, alerted and defrauded customers over a rolling 30-day window."""
    return dashboards.approx_customers_affected(upstream.mart(spark, source_dir))


def transaction_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each customer's clean transactions into bursts with gaps under 15 minutes."""
    return patterns.transaction_bursts(upstream.clean(spark, source_dir))


def fraud_episode_catch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether and when each fraud episode was detected, and the loss before its first alert."""
    return patterns.fraud_episodes(upstream.mart(spark, source_dir))


def card_testing_followups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unusually large charges within an hour after a small card-testing charge."""
    clean_df, hot_slices = upstream.get_clean_with_hot_slices(
        TRANSACTIONS.read(spark, source_dir)
    )
    return patterns.card_testing_followups(
        clean_df, CUSTOMERS.read(spark, source_dir), busy=hot_slices
    )


def amount_pattern_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share and flag rate of micro, round and outlier amounts within each class."""
    clean_df, hot_slices = upstream.get_clean_with_hot_slices(
        TRANSACTIONS.read(spark, source_dir)
    )
    scored_df = mart.mart_from_clean(clean_df, upstream.BASELINE_SCORECARD, hot_slices)
    return patterns.amount_pattern_recall(
        scored_df, CUSTOMERS.read(spark, source_dir), hot_slices
    )
