"""DuckDB reference SQL for the maintenance queries. Each incremental update is expressed as a full rebuild."""

from cardsentry.queries.upstream_sql import (
    DEDUP_ORDER,
    DELIVERED_ROWS,
    HISTORY_CTES,
    HISTORY_AND_CURRENT_CTES,
    BASELINE_SCORE,
    IS_VALID,
    RISK_FLAGS,
    TRANSACTION_COLUMNS,
    VELOCITY_AND_GAP,
    build_layer_ctes,
)

MERGE_DELIVERIES = f"""{HISTORY_AND_CURRENT_CTES}
SELECT *, if(transaction_id IN (SELECT transaction_id FROM clean), 'updated', 'inserted') AS change
FROM (FROM clean_now EXCEPT FROM clean)
UNION ALL SELECT *, 'deleted' FROM clean ANTI JOIN clean_now USING (transaction_id)"""

UPDATE_FEATURES = f"{HISTORY_AND_CURRENT_CTES} FROM features_now"

UPSERT_MART = f"""{HISTORY_AND_CURRENT_CTES}
SELECT transaction_id,
    CASE WHEN was.is_fraud IS NULL THEN 'inserted' WHEN now.is_fraud IS NULL THEN 'deleted' ELSE 'updated' END
        AS change,
    was.lr_fraud_score AS old_score, now.lr_fraud_score AS new_score,
    ['withdrawn', 'same', 'raised'][2 + coalesce(now.lr_flagged, 0) - coalesce(was.lr_flagged, 0)] AS alert
FROM (FROM mart EXCEPT FROM mart_now) was FULL JOIN (FROM mart_now EXCEPT FROM mart) now USING (transaction_id)"""

BACKFILL_MONTH = f"{HISTORY_AND_CURRENT_CTES} FROM mart_now WHERE strftime(transaction_date, '%Y_%m') = '2026_02'"

SUBJECT_ACCESS_EXPORT = f"""{HISTORY_CTES}
SELECT request_id, {TRANSACTION_COLUMNS}, failure_reasons,
    if(failure_reasons = '', lr_fraud_score, NULL) AS lr_fraud_score
FROM gated
JOIN (SELECT customer_id, min(request_id) AS request_id FROM privacy_requests WHERE request_type = 'access'
      GROUP BY customer_id) USING (customer_id)
LEFT JOIN (SELECT transaction_id, lr_fraud_score FROM mart) USING (transaction_id)"""

ERASE_CUSTOMERS = f"""{HISTORY_CTES},
held AS (
    SELECT 'stg_customers' AS layer, customer_id FROM raw_customers
    UNION ALL SELECT 'stg_transactions', customer_id FROM raw_transactions
    UNION ALL SELECT 'dq_quarantine_transactions', customer_id FROM quarantine
    UNION ALL SELECT unnest(['dq_clean_transactions', 'features_transactions', 'fraud_mart']), customer_id FROM clean)
SELECT layer, count(customer_id) AS rows_before, count(erased) AS rows_erased,
    rows_before - rows_erased AS rows_after, count(DISTINCT erased) AS customers_erased
FROM (SELECT unnest(['stg_customers', 'stg_transactions', 'dq_clean_transactions', 'dq_quarantine_transactions',
                     'features_transactions', 'fraud_mart']) AS layer)
LEFT JOIN held USING (layer)
LEFT JOIN (SELECT DISTINCT customer_id AS erased FROM privacy_requests WHERE request_type = 'erasure')
    ON customer_id = erased
GROUP BY layer"""

RETENTION_PURGE = f"""{HISTORY_CTES},
held AS (
    SELECT 'stg_transactions' AS layer, transaction_dt FROM raw_transactions
    UNION ALL SELECT 'dq_quarantine_transactions', transaction_dt FROM quarantine
    UNION ALL SELECT 'fraud_mart', transaction_dt FROM clean),
limits AS (
    SELECT layer, (SELECT max(transaction_dt)::DATE FROM raw_transactions) - days + 1 AS keep_from
    FROM (VALUES ('stg_transactions', 30), ('dq_quarantine_transactions', 75), ('fraud_mart', 60)) AS t(layer, days))
SELECT layer, keep_from, count(transaction_dt) AS rows_before,
    count(*) FILTER (transaction_dt >= keep_from) AS rows_after,
    min(transaction_dt) FILTER (transaction_dt >= keep_from) AS oldest_dt
FROM limits LEFT JOIN held USING (layer) GROUP BY layer, keep_from"""

KEEP_DELETIONS_IN_FORCE = f"""{HISTORY_CTES},
erased AS (SELECT customer_id FROM privacy_requests WHERE request_type = 'erasure'),
delivered AS (FROM ({DELIVERED_ROWS}) ANTI JOIN erased USING (customer_id)),
regated AS (
    SELECT {TRANSACTION_COLUMNS} FROM gated ANTI JOIN erased USING (customer_id)
    WHERE failure_reasons = '' OR transaction_id IN (SELECT transaction_id FROM delivered)
    UNION ALL FROM delivered),
{build_layer_ctes("FROM regated", "_now")}
FROM mart_now WHERE transaction_date >= (SELECT coalesce(max(transaction_dt)::DATE - 59, DATE '0001-01-01')
                                         FROM raw_transactions)"""

_STORED_LAYERS = """
    SELECT 'stg_transactions' AS layer, is_fraud, transaction_amt, 0 AS lr_flagged FROM gated{0}
    UNION ALL SELECT 'dq_quarantine_transactions', is_fraud, transaction_amt, 0 FROM quarantine{0}
    UNION ALL SELECT unnest(['dq_clean_transactions', 'features_transactions', 'fraud_mart']), is_fraud,
        transaction_amt, lr_flagged FROM mart{0}"""

REPLACE_PUBLISHED_TABLES = f"""{HISTORY_AND_CURRENT_CTES},
held AS (
    SELECT 'failed' AS attempt, * FROM ({_STORED_LAYERS.format("")})
    UNION ALL SELECT 'succeeded', * FROM ({_STORED_LAYERS.format("_now")}))
SELECT layer, attempt, count(is_fraud) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
    coalesce(sum(round(transaction_amt * 100)::BIGINT), 0)::BIGINT AS amt_cents,
    if(layer = 'fraud_mart', count(*) FILTER (lr_flagged = 1), NULL) AS n_flagged
FROM (SELECT layer, unnest(['failed', 'succeeded']) AS attempt
      FROM (SELECT unnest(['stg_transactions', 'dq_clean_transactions', 'dq_quarantine_transactions',
                           'features_transactions', 'fraud_mart']) AS layer))
LEFT JOIN held USING (layer, attempt) GROUP BY layer, attempt"""

# Rebuild the full mart for each snapshot (`state`). State 0 is the historical data before any delivery.
ALERT_HISTORY = f"""WITH
states AS (
    SELECT delivered_at, row_number() OVER (ORDER BY delivered_at NULLS FIRST) - 1 AS state
    FROM (SELECT delivered_at FROM new_transactions UNION SELECT NULL)),
received AS (
    SELECT *, 0 AS since FROM raw_transactions
    UNION ALL SELECT {TRANSACTION_COLUMNS}, state FROM new_transactions JOIN states USING (delivered_at)),
clean AS (
    FROM (SELECT *, unnest(range(since, (SELECT count(*) FROM states))) AS state FROM received)
    QUALIFY row_number() OVER (PARTITION BY state, transaction_id ORDER BY {DEDUP_ORDER}) = 1 AND {IS_VALID}),
alerts AS (
    SELECT *, state - row_number() OVER (PARTITION BY transaction_id ORDER BY state) AS run FROM (
        SELECT *, {BASELINE_SCORE} FROM (
            SELECT *, {VELOCITY_AND_GAP}, {RISK_FLAGS} FROM clean
            WINDOW by_time AS (PARTITION BY state, customer_id ORDER BY epoch_us(transaction_dt)),
                by_row AS (PARTITION BY state, customer_id ORDER BY transaction_dt, transaction_id)))
    WHERE lr_flagged = 1),
spells AS (
    SELECT transaction_id, min(state) AS raised, max(state) + 1 AS withdrawn,
        arg_min(customer_id, state) AS customer_id, arg_min(lr_fraud_score, state) AS raised_score
    FROM alerts GROUP BY transaction_id, run)
SELECT spells.transaction_id, (row_number() OVER (PARTITION BY spells.transaction_id ORDER BY raised))::INT AS spell,
    spells.customer_id, opening.delivered_at AS raised_at, raised_score, closing.delivered_at AS withdrawn_at,
    CASE WHEN clean.state IS NOT NULL THEN 'rescored' WHEN closing.state IS NOT NULL THEN 'removed' END AS cause
FROM spells JOIN states opening ON opening.state = raised
LEFT JOIN states closing ON closing.state = withdrawn
LEFT JOIN clean ON clean.state = withdrawn AND clean.transaction_id = spells.transaction_id"""
