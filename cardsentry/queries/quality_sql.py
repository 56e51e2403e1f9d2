"""DuckDB reference SQL for the data quality queries."""

from cardsentry import schemas
from cardsentry.queries.upstream_sql import HISTORY_CTES, IS_VALID, TRANSACTION_COLUMNS

QUALITY_GATE = (
    f"{HISTORY_CTES} SELECT {TRANSACTION_COLUMNS}, failure_reasons FROM gated"
)

QUALITY_SUMMARY = f"""{HISTORY_CTES}
SELECT (SELECT count(*) FROM raw_transactions) AS total, (SELECT count(*) FROM clean) AS clean,
    (SELECT count(*) FROM quarantine) AS quarantined"""

REASON_BREAKDOWN = f"""{HISTORY_CTES}
SELECT reason, count(*) AS n, (row_number() OVER (ORDER BY n DESC, reason))::INT AS place
FROM (SELECT unnest(string_split(failure_reasons, ',')) AS reason FROM quarantine) GROUP BY reason"""

REASON_COMBINATIONS = f"""{HISTORY_CTES}
SELECT failure_reasons, count(*) * len(string_split(failure_reasons, ',')) AS n_failures, count(*) AS n_rows
FROM quarantine GROUP BY failure_reasons"""

QUARANTINE_AUDIT_TRAIL = f"""{HISTORY_CTES}
SELECT transaction_id, dup_rank, unnest(string_split(failure_reasons, ',')) AS reason, customer_id,
    transaction_dt, transaction_amt, merchant_category,
    transaction_id IN (SELECT transaction_id FROM clean) AS id_survives
FROM quarantine"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in schemas.TRANSACTIONS.names
)

DUPLICATE_CONFLICTS = f"""
SELECT transaction_id, count(*) AS n_copies, count(DISTINCT ({TRANSACTION_COLUMNS})) AS n_versions,
    concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns,
    min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
    coalesce(min(transaction_dt) FILTER ({IS_VALID}) > first_dt, false) AS good_copy_lost
FROM raw_transactions GROUP BY transaction_id HAVING n_copies > 1"""

_LAYER_TOTALS = ", ".join(
    f"""count(*) FILTER (layer = '{layer}') AS {layer}_rows,
    coalesce(sum(round(transaction_amt * 100)::BIGINT) FILTER (layer = '{layer}'), 0)::BIGINT AS {layer}_cents"""
    for layer in ("staged", "quarantined", "mart", "flagged")
)

LAYER_RECONCILIATION = f"""{HISTORY_CTES}
SELECT transaction_dt::DATE AS transaction_date, {_LAYER_TOTALS}
FROM (SELECT 'staged' AS layer, transaction_dt, transaction_amt FROM raw_transactions
      UNION ALL SELECT 'quarantined', transaction_dt, transaction_amt FROM quarantine
      UNION ALL SELECT 'mart', transaction_dt, transaction_amt FROM mart
      UNION ALL SELECT 'flagged', transaction_dt, transaction_amt FROM mart WHERE lr_flagged = 1)
GROUP BY transaction_date"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(DISTINCT {name}) AS n_distinct,
        if({is_text}, count(*) FILTER (replace({name}::VARCHAR, ' ', '') = ''), NULL) AS n_blank,
        if({is_text}, max(length({name}::VARCHAR)), NULL)::INT AS max_length
    FROM raw_transactions"""
    for name, is_text in (
        (field.name, field.dataType == schemas.TEXT) for field in schemas.TRANSACTIONS
    )
)

CUSTOMER_CONSISTENCY = """
SELECT customer_id,
    CASE WHEN NOT is_known THEN 'unknown' WHEN n_txns = 0 THEN 'inactive'
         WHEN regions + products > 0 THEN 'mismatch' ELSE 'ok' END AS status,
    n_txns, if(is_known, regions, NULL) AS region_mismatches, if(is_known, products, NULL) AS product_mismatches
FROM (
    SELECT coalesce(t.customer_id, c.customer_id) AS customer_id, count(c.customer_id) > 0 AS is_known,
        count(transaction_id) AS n_txns,
        count(transaction_id) FILTER (customer_home_region IS DISTINCT FROM home_region) AS regions,
        count(transaction_id) FILTER (t.product_line IS DISTINCT FROM c.product_line) AS products
    FROM raw_transactions t FULL JOIN raw_customers c ON t.customer_id = c.customer_id GROUP BY 1)"""

DELIVERY_AUDIT = f"""
SELECT delivered_at, count(*) AS n_rows,
    count(*) FILTER (transaction_dt + INTERVAL 1 DAY < delivered_at) AS n_late,
    count(*) FILTER (transaction_dt > delivered_at) AS n_future,
    count(*) FILTER (is_resent) AS n_resent, count(*) FILTER (NOT {IS_VALID}) AS n_defective,
    min(transaction_dt) AS oldest_dt
FROM (SELECT *, transaction_id IN (SELECT transaction_id FROM raw_transactions)
            OR delivered_at > min(delivered_at) OVER (PARTITION BY transaction_id) AS is_resent
      FROM new_transactions)
GROUP BY delivered_at"""

INPUT_DRIFT = """
WITH edges AS (
    SELECT [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT list(transaction_amt ORDER BY transaction_amt) AS amounts
          FROM raw_transactions WHERE transaction_amt IS NOT NULL)),
binned AS (
    SELECT is_new,
        unnest(['transaction_amt', 'transaction_hour', 'card_type', 'merchant_category', 'product_line',
                'merchant_region']) AS column_name,
        unnest([if(transaction_amt IS NULL, NULL, len([e FOR e IN edges IF e < transaction_amt]))::VARCHAR,
                hour(transaction_dt)::VARCHAR, card_type, merchant_category, product_line, merchant_region]) AS bin
    FROM (SELECT *, false AS is_new FROM raw_transactions
          UNION ALL BY NAME SELECT *, true AS is_new FROM new_transactions), edges),
shares AS (
    SELECT *, (n_old + 0.5) / sum(n_old + 0.5) OVER per_column AS old_share,
        (n_new + 0.5) / sum(n_new + 0.5) OVER per_column AS new_share
    FROM (SELECT column_name, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
          FROM binned GROUP BY column_name, bin)
    WINDOW per_column AS (PARTITION BY column_name))
SELECT column_name, count(*) AS n_bins, count(*) FILTER (n_old = 0) AS n_new_bins,
    sum((new_share - old_share) * ln(new_share / old_share)) AS psi
FROM shares GROUP BY column_name"""
