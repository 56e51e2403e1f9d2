"""The mart: the curated, scored table that every report and dashboard reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hour,
    isnotnull,
    posexplode,
    sort_array,
    to_date,
)

from cardsentry import schemas
from cardsentry.functions.numbers import flag
from cardsentry.operators.features import (
    HISTORY_FEATURES,
    VELOCITY_SPANS,
    with_features,
)
from cardsentry.operators.logistic import Model, Scorecard
from cardsentry.operators.slices import Slices

SCORE_COL = "lr_fraud_score"
CONTRIBUTION_DECIMALS = 6


def with_scores(features_df: DataFrame, model: Model) -> DataFrame:
    """Add the fraud score and flag rows at or above the model's threshold. Rows with a null score are not flagged."""
    return features_df.withColumn(SCORE_COL, model.score()).withColumn(
        "lr_flagged", flag(col(SCORE_COL) >= model.threshold)
    )


def mart_from_features(features_df: DataFrame, model: Model) -> DataFrame:
    """Score every feature row and select the mart columns in schema order."""
    time_columns = {
        "transaction_date": to_date("transaction_dt"),
        "transaction_hour": hour("transaction_dt"),
    }
    return (
        with_scores(features_df, model)
        .withColumns(time_columns)
        .selectExpr(*schemas.MART.names)
    )


def required_features(model: Model) -> list[str]:
    """Return the history features required by the mart schema or the model."""
    return [
        name
        for name in HISTORY_FEATURES
        if name in VELOCITY_SPANS or name in model.inputs
    ]


def needs_only_velocity(model: Model) -> bool:
    """Return whether all required history features are velocity features, so a 24-hour lookback is enough."""
    return set(required_features(model)) <= set(VELOCITY_SPANS)


def mart_from_clean(
    clean_df: DataFrame, model: Model, hot_key_slices: Slices | None = None
) -> DataFrame:
    """Build the mart from cleaned transactions, computing only the required features."""
    return mart_from_features(
        with_features(clean_df, required_features(model), hot_key_slices), model
    )


def filter_scored(mart_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null score."""
    return mart_df.where(isnotnull(SCORE_COL))


def mart_summary(mart_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a single row with the row count, flagged and fraud counts and rates, and any ``extra_aggs``."""
    return mart_df.agg(
        expr("count(*) AS n"),
        expr("count_if(lr_flagged = 1) AS flagged"),
        expr("avg(lr_flagged) AS flag_rate"),
        expr("count_if(is_fraud = 1) AS fraud"),
        expr("avg(is_fraud) AS fraud_rate"),
        *extra_aggs,
    )


def explain_alerts(mart_df: DataFrame, model: Scorecard) -> DataFrame:
    """Return one row per alert and feature with its contribution to the log odds, ranked largest first."""
    contribution_exprs = [
        f"""struct(-round({float(weight)!r}D * {name}, {CONTRIBUTION_DECIMALS}) AS minus_contribution,
                   {index} AS input_order, '{name}' AS feature, double({name}) AS feature_value)"""
        for index, (name, weight) in enumerate(model.weights.items())
    ]
    return (
        mart_df.where("lr_flagged = 1")
        .select(
            "transaction_id",
            posexplode(sort_array(array(*map(expr, contribution_exprs)))),
        )
        .selectExpr(
            "transaction_id",
            "col.feature",
            "col.feature_value",
            "-col.minus_contribution AS contribution",
            "pos + 1 AS place",
        )
    )
