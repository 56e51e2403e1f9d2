"""Schema definitions for the inputs and all derived layers."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from existing ``fields`` followed by a nullable field per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


TRANSACTIONS = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    product_line=TEXT,
    transaction_dt=TIME,
    transaction_amt=DOUBLE,
    card_type=TEXT,
    merchant_category=TEXT,
    merchant_region=TEXT,
    customer_home_region=TEXT,
    merchant_distance_miles=DOUBLE,
    is_fraud=LONG,
)

DELIVERIES = build_schema(*TRANSACTIONS, delivered_at=TIME)

CUSTOMERS = build_schema(
    customer_id=TEXT, home_region=TEXT, product_line=TEXT, avg_txn_amt=DOUBLE
)

PRIVACY_REQUESTS = build_schema(
    request_id=LONG,
    customer_id=TEXT,
    request_type=TEXT,
    requested_at=TIME,
    request_note=TEXT,
)

REGION_GRANTS = build_schema(user_principal=TEXT, role_name=TEXT, home_region=TEXT)

COST_SCENARIOS = build_schema(
    scenario_id=LONG,
    scenario_name=TEXT,
    missed_fraud_cost=LONG,
    false_alarm_cost=LONG,
    reviews_per_10k=LONG,
)

QUARANTINE = build_schema(*TRANSACTIONS, failure_reasons=ArrayType(TEXT))

FEATURES = build_schema(
    *TRANSACTIONS,
    txns_last_1hr=LONG,
    txns_last_24hr=LONG,
    minutes_since_last_txn=LONG,
    rolling_avg_amt_prior_5txns=DOUBLE,
    amt_zscore_vs_customer_baseline=DOUBLE,
    is_out_of_region=INT,
    is_late_night=INT,
)

MART = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    product_line=TEXT,
    transaction_dt=TIME,
    transaction_date=DATE,
    transaction_hour=INT,
    transaction_amt=DOUBLE,
    card_type=TEXT,
    merchant_category=TEXT,
    merchant_region=TEXT,
    customer_home_region=TEXT,
    merchant_distance_miles=DOUBLE,
    is_out_of_region=INT,
    is_late_night=INT,
    txns_last_1hr=LONG,
    txns_last_24hr=LONG,
    is_fraud=LONG,
    lr_fraud_score=DOUBLE,
    lr_flagged=INT,
)
