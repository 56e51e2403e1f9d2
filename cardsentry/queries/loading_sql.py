"""Reference implementations of the loading queries in DuckDB SQL."""

from cardsentry.queries.upstream_sql import HISTORY_CTES

LOAD_STAGING = """
SELECT count(*) AS txn_count, (SELECT count(*) FROM raw_customers) AS cust_count, mean(is_fraud) AS fraud_rate
FROM raw_transactions"""

STAGE_ONE_MONTH = """
FROM raw_transactions WHERE transaction_dt >= (SELECT date_trunc('month', max(transaction_dt)) FROM raw_transactions)"""

REFRESH_ALL_LAYERS = f"""{HISTORY_CTES}
SELECT unnest(['raw_transactions', 'stg_transactions']) AS layer, count(*) AS n_rows,
    count(*) FILTER (is_fraud = 1) AS n_fraud
FROM raw_transactions
UNION ALL SELECT unnest(['raw_customers', 'stg_customers']), count(*), NULL FROM raw_customers
UNION ALL SELECT 'dq_quarantine_transactions', count(*), count(*) FILTER (is_fraud = 1) FROM quarantine
UNION ALL
SELECT unnest(['dq_clean_transactions', 'features_transactions', 'fraud_mart', 'fraud_mart_csv']), count(*),
    count(*) FILTER (is_fraud = 1)
FROM clean"""

RESTART_REFRESH = f"""{HISTORY_CTES}
SELECT unnest(['raw_transactions', 'stg_transactions']) AS layer, true AS complete_at_stop, count(*) AS n_rows,
    NULL::BIGINT AS n_flagged
FROM raw_transactions
UNION ALL SELECT unnest(['raw_customers', 'stg_customers']), true, count(*), NULL FROM raw_customers
UNION ALL SELECT 'dq_clean_transactions', true, count(*), NULL FROM clean
UNION ALL SELECT 'dq_quarantine_transactions', true, count(*), NULL FROM quarantine
UNION ALL SELECT 'features_transactions', false, count(*), NULL FROM features
UNION ALL SELECT 'fraud_mart', false, count(*), count(*) FILTER (lr_flagged = 1) FROM mart"""
