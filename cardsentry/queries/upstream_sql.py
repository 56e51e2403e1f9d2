"""DuckDB SQL for the quality gate, features and mart, shared by the other ``*_sql`` modules.

The statements expect each input to be registered as a view of the same name.
"""

from cardsentry import schemas

TRANSACTION_COLUMNS = ", ".join(schemas.TRANSACTIONS.names)

HISTORY_ROWS = "FROM raw_transactions"
DELIVERED_ROWS = f"SELECT {TRANSACTION_COLUMNS} FROM new_transactions"
ALL_ROWS = f"{HISTORY_ROWS} UNION ALL {DELIVERED_ROWS}"

IS_VALID = "(merchant_category IS NOT NULL AND coalesce(transaction_amt, 0) >= 0)"

DEDUP_ORDER = """transaction_dt, (merchant_category IS NULL)::INT + (coalesce(transaction_amt, 0) < 0)::INT,
    customer_id, product_line, transaction_amt, card_type, merchant_category, merchant_region,
    customer_home_region, merchant_distance_miles, is_fraud"""

RISK_FLAGS = """coalesce(merchant_region <> customer_home_region, false)::INT AS is_out_of_region,
    (hour(transaction_dt) <= 4)::INT AS is_late_night"""

VELOCITY_AND_GAP = """count(*) OVER (by_time RANGE 3600000000 PRECEDING EXCLUDE CURRENT ROW) AS txns_last_1hr,
    count(*) OVER (by_time RANGE 86400000000 PRECEDING EXCLUDE CURRENT ROW) AS txns_last_24hr,
    (epoch_us(date_trunc('minute', transaction_dt))
        - epoch_us(date_trunc('minute', lag(transaction_dt) OVER by_row))) // 60000000 AS minutes_since_last_txn"""

CUSTOMER_WINDOWS = """customer AS (PARTITION BY customer_id),
    by_time AS (PARTITION BY customer_id ORDER BY epoch_us(transaction_dt)),
    by_row AS (PARTITION BY customer_id ORDER BY transaction_dt, transaction_id)"""

BASELINE_SCORE = """round(1 / (1 + exp(least(700, -(-4.01::DOUBLE + 2.5::DOUBLE * txns_last_1hr
        - 0.25::DOUBLE * txns_last_24hr + 2 * is_out_of_region + 0.8::DOUBLE * is_late_night
        + 0.003 * transaction_amt)))) + 0 * transaction_amt, 9) AS lr_fraud_score,
    coalesce(lr_fraud_score >= 0.9, false)::INT AS lr_flagged"""


def build_layer_ctes(source_sql: str, suffix: str = "") -> str:
    """Build the ``gated``, ``clean``, ``quarantine``, ``features`` and ``mart`` CTEs over ``source_sql``."""
    return f"""
gated{suffix} AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {DEDUP_ORDER}) AS dup_rank,
        concat_ws(',', if(dup_rank > 1, 'duplicate_transaction_id', NULL),
                       if(merchant_category IS NULL, 'null_merchant_category', NULL),
                       if(transaction_amt < 0, 'negative_transaction_amt', NULL)) AS failure_reasons
    FROM ({source_sql})),
clean{suffix} AS (SELECT {TRANSACTION_COLUMNS} FROM gated{suffix} WHERE failure_reasons = ''),
quarantine{suffix} AS (FROM gated{suffix} WHERE failure_reasons <> ''),
features{suffix} AS (
    SELECT *, {VELOCITY_AND_GAP},
        mean(transaction_amt) OVER (by_row ROWS 5 PRECEDING EXCLUDE CURRENT ROW) AS rolling_avg_amt_prior_5txns,
        if(count(DISTINCT transaction_amt) OVER customer > 1,
           (transaction_amt - mean(transaction_amt) OVER customer) / stddev_samp(transaction_amt) OVER customer,
           NULL) AS amt_zscore_vs_customer_baseline,
        {RISK_FLAGS}
    FROM clean{suffix} WINDOW {CUSTOMER_WINDOWS}),
mart{suffix} AS (
    SELECT {", ".join(schemas.MART.names)} FROM (
        SELECT *, transaction_dt::DATE AS transaction_date, hour(transaction_dt)::INT AS transaction_hour,
            {BASELINE_SCORE}
        FROM features{suffix}))"""


HISTORY_CTES = f"WITH {build_layer_ctes(HISTORY_ROWS)}"
DELIVERED_CTES = f"WITH {build_layer_ctes(DELIVERED_ROWS)}"
# CTEs with the _now suffix cover both historical and delivered transactions.
HISTORY_AND_CURRENT_CTES = f"{HISTORY_CTES}, {build_layer_ctes(ALL_ROWS, '_now')}"
