"""Training, scoring and evaluation of the logistic regression and isolation forest models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from cardsentry import tables
from cardsentry.operators.features import build_feature_table
from cardsentry.operators.forest import IsolationForest
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.mart import SCORE_COL, mart_from_features, with_scores
from cardsentry.operators.metrics import threshold_sweep
from cardsentry.operators.preparation import report_excluded_rows
from cardsentry.operators.splits import IS_TEST
from cardsentry.plans import evaluation, layers, training, validation
from cardsentry.plans.refresh import Site
from cardsentry.queries import upstream
from cardsentry.session import run_concurrently
from cardsentry.sources import model_store
from cardsentry.sources.inputs import DELIVERIES, TRANSACTIONS
from cardsentry.sources.scratch import materialize, scratch_path


def fit_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return its scaling parameters and coefficients."""
    return upstream.examples(spark, source_dir).fit_logistic().terms(spark)


def fit_isolation_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit an unsupervised isolation forest, save it with its scaling parameters, and return its nodes."""
    return _fit_and_save_forest(spark, upstream.examples(spark, source_dir)).nodes


def score_isolation_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save an isolation forest, then return the anomaly score of every usable clean row."""
    examples = upstream.examples(spark, source_dir)
    score = _fit_and_save_forest(spark, examples).score()
    return examples.rows.select(
        "transaction_id", "is_fraud", score.alias("anomaly_score")
    )


def flag_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag anomalies above the threshold at which the training flag rate matches the training fraud rate."""
    return training.flag_anomalies(upstream.examples(spark, source_dir))


def evaluate_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare both models on the test set at their own and at matched flag rates, saving additional reports."""
    results = evaluation.evaluate_models(upstream.examples(spark, source_dir))
    return results.keep_reports(scratch_path(spark, "reports"))["model_comparison"]


def held_out_class_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 for each fitted model on the test set."""
    return evaluation.evaluate_models(
        upstream.examples(spark, source_dir)
    ).classification_reports()


def held_out_threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fitted logistic model's test-set alert volume, precision and recall at eight thresholds."""
    split_df, train = upstream.examples(spark, source_dir).split()
    return threshold_sweep(
        with_scores(split_df.where(IS_TEST), train.fit_logistic()), SCORE_COL
    )


def build_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit on all usable rows, save the model, then publish and export the scored mart."""
    lakehouse = Site(spark, scratch_path(spark, "site"))
    features_df = materialize(upstream.features(spark, source_dir))
    model = training.Examples.of(features_df).fit_logistic()
    model_store.save_logistic(spark, model, lakehouse.model_dir)
    mart_df = layers.publish_mart(
        lakehouse.warehouse, mart_from_features(features_df, model), model
    )
    lakehouse.export_mart()
    return mart_df


def score_with_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a model on historical data and save it, then reload it to score newly delivered transaction IDs."""
    model_dir = scratch_path(spark, "models")
    history_examples, features_df = _history_and_new_features(spark, source_dir)
    model_store.save_logistic(spark, history_examples.fit_logistic(), model_dir)

    model = model_store.load_logistic(spark, model_dir)
    report_excluded_rows(features_df, model.scaling.encoding)
    return with_scores(features_df, model).select(
        "transaction_id", "customer_id", "is_fraud", SCORE_COL, "lr_flagged"
    )


def out_of_time_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrain monthly and evaluate on the following month to avoid look-ahead bias."""
    return validation.out_of_time_backtest(
        *upstream.get_clean_with_hot_slices(TRANSACTIONS.read(spark, source_dir))
    )


def out_of_fold_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every usable row with a model trained on the other folds."""
    return validation.out_of_fold_scores(upstream.examples(spark, source_dir))


def feature_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each feature group's contribution to test-set average precision."""
    return validation.feature_ablation(upstream.examples(spark, source_dir))


def drift_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train both models on historical data and compare them on new IDs, including fraud only one detects."""
    return validation.drift_comparison(*_history_and_new_features(spark, source_dir))


def _fit_and_save_forest(
    spark: SparkSession, examples: training.Examples
) -> IsolationForest:
    model_dir = scratch_path(spark, "models")
    model_store.save_forest(spark, examples.fit_forest(), model_dir)
    return model_store.load_forest(spark, model_dir)


def _history_and_new_features(
    spark: SparkSession, source_dir: str
) -> tuple[training.Examples, DataFrame]:
    return tuple(
        run_concurrently(
            spark,
            [
                partial(step, spark, source_dir)
                for step in (upstream.examples, _new_features)
            ],
        )
    )


def _new_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return features for IDs found only in the deliveries, computed over the union of history and deliveries."""
    history_df = TRANSACTIONS.read(spark, source_dir)
    deliveries_df = DELIVERIES.read(spark, source_dir).drop("delivered_at")
    join_keys = ["transaction_id"]
    delivered_ids_df = materialize(deliveries_df.select(join_keys).distinct())
    resent_ids_df = materialize(
        join_on_keys(
            history_df.select(join_keys), delivered_ids_df, join_keys, "left_semi"
        ).distinct()
    )
    # Carry a source flag through the window functions so historical rows can be filtered out without a join.
    staged_df = history_df.withColumn("is_delivered", lit(False)).union(
        deliveries_df.select("*", isnotnull(*join_keys))
    )
    features_df = build_feature_table(
        *upstream.get_clean_with_hot_slices(staged_df), only=col("is_delivered")
    )
    new_df = join_on_keys(
        features_df,
        resent_ids_df,
        join_keys,
        "left_anti",
        hot=tables.CLEAN.known_slices(join_keys),
    )
    return training.store_model_columns(new_df, ["customer_id"])
