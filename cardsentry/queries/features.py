"""Feature engineering and preprocessing queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import features, preparation, splits
from cardsentry.plans import layers
from cardsentry.queries import upstream
from cardsentry.sources.inputs import DELIVERIES, TRANSACTIONS
from cardsentry.sources.model_store import save_scaling
from cardsentry.sources.scratch import materialize, scratch_path


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the feature table: velocity, recency and spending features and two risk flags per clean row."""
    clean_df, hot_slices = upstream.get_clean_with_hot_slices(
        TRANSACTIONS.read(spark, source_dir)
    )
    return layers.store_features(
        upstream.create_temp_warehouse(spark), clean_df, hot_slices
    )


def class_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feature means for fraudulent and legitimate transactions."""
    return features.class_separation(
        upstream.features(
            spark, source_dir, [*features.VELOCITY_SPANS, features.GAP_COL]
        )
    )


def point_in_time_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each amount's z-score using only the customer's prior transactions."""
    features_df = upstream.features(spark, source_dir, features.POINT_IN_TIME_FEATURES)
    return features_df.select(
        "transaction_id", "customer_id", *features.POINT_IN_TIME_FEATURES
    )


def impute_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute history features that are null because a customer is new or their amounts have zero variance."""
    nullable_cols = (
        features.GAP_COL,
        features.ROLLING_AVERAGE_COL,
        features.ZSCORE_COL,
    )
    features_df = upstream.features(spark, source_dir, nullable_cols)
    return preparation.impute(
        materialize(
            features_df.select("transaction_id", "transaction_amt", *nullable_cols)
        )
    )


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feature vectors, with the feature names in the column metadata under ``terms``."""
    examples = upstream.examples(spark, source_dir)
    vector = examples.encoding.vector().alias(
        "features", metadata={"terms": examples.encoding.terms}
    )
    return examples.rows.select("transaction_id", vector, "is_fraud")


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize the feature vectors and save the scaling parameters for reuse on other data."""
    examples = upstream.examples(spark, source_dir)
    scaling = examples.fit_scaling()
    save_scaling(spark, scaling, scratch_path(spark, "models"))
    return examples.rows.select("transaction_id", scaling.vector().alias("scaled"))


def one_hot_frozen_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot encode delivered rows with the historical category levels, so unseen values do not shift indices."""
    levels = preparation.category_levels(upstream.clean(spark, source_dir))
    return DELIVERIES.read(spark, source_dir).select(
        "transaction_id",
        "delivered_at",
        preparation.one_hot(levels).alias("encoded"),
        preparation.unseen_count(levels).alias("n_unseen"),
    )


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Randomly split the clean rows 70/30, stratified by fraud label."""
    return splits.stratified_split(
        upstream.clean(spark, source_dir).select("transaction_id", "is_fraud")
    )


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and fraud rate of the training and test sets."""
    return splits.split_summary(stratified_split(spark, source_dir))


def time_based_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the clean rows 70/30 by time, so every test row is later than every training row."""
    clean_df = upstream.clean(spark, source_dir)
    return splits.time_based_split(
        clean_df.select("transaction_id", "transaction_dt", "is_fraud")
    )


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute sample weights that give the fraud and legitimate classes equal total weight."""
    clean_df = upstream.clean(spark, source_dir)
    return clean_df.select(
        "transaction_id",
        "is_fraud",
        splits.balanced_weight(splits.class_sizes(clean_df)).alias("weight"),
    )
