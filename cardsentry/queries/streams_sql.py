"""DuckDB reference SQL for the final results of the streaming queries, computed over the full input."""

from cardsentry.queries.reporting_sql import sessionize_sql
from cardsentry.queries.upstream_sql import (
    DEDUP_ORDER,
    CUSTOMER_WINDOWS,
    DELIVERED_CTES,
    HISTORY_CTES,
    HISTORY_AND_CURRENT_CTES,
    BASELINE_SCORE,
    IS_VALID,
    RISK_FLAGS,
    TRANSACTION_COLUMNS,
    VELOCITY_AND_GAP,
)

STREAM_LAND_DELIVERIES = """
SELECT strftime(transaction_dt, '%Y_%m') AS period, delivered_at, count(*) AS n_rows,
    count(DISTINCT transaction_id) AS n_ids
FROM new_transactions GROUP BY ALL"""

STREAM_QUALITY_GATE = (
    f"{DELIVERED_CTES} SELECT {TRANSACTION_COLUMNS}, failure_reasons FROM gated"
)

STREAM_REFRESH_MART = f"{HISTORY_AND_CURRENT_CTES} FROM mart_now"

STREAM_FIRST_DECISIONS = f"""{HISTORY_CTES},
accepted AS (
    SELECT *, {RISK_FLAGS} FROM new_transactions ANTI JOIN raw_transactions USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at, {DEDUP_ORDER}) = 1 AND {IS_VALID}),
known AS (
    SELECT customer_id, transaction_dt AS happened, '-infinity'::TIMESTAMP AS known_since FROM clean
    UNION ALL SELECT customer_id, transaction_dt, delivered_at FROM accepted),
counted AS (
    SELECT transaction_id, count(*) FILTER (happened + INTERVAL 60 MINUTES >= transaction_dt) - 1 AS txns_last_1hr,
        count(*) - 1 AS txns_last_24hr
    FROM accepted JOIN known USING (customer_id)
    WHERE known_since <= delivered_at AND happened BETWEEN transaction_dt - INTERVAL 1 DAY AND transaction_dt
    GROUP BY transaction_id)
SELECT transaction_id, customer_id, transaction_dt, delivered_at, txns_last_1hr, txns_last_24hr, {BASELINE_SCORE}
FROM accepted JOIN counted USING (transaction_id)"""

STREAM_VELOCITY = f"""
SELECT *, {VELOCITY_AND_GAP}
FROM (SELECT DISTINCT transaction_id, customer_id, transaction_dt FROM raw_transactions WHERE {IS_VALID})
WINDOW {CUSTOMER_WINDOWS}"""

STREAM_CUSTOMER_BASELINE = f"""
SELECT customer_id, count(*) AS n_txns, mean(transaction_amt) AS mean_amt,
    stddev_samp(transaction_amt) * (count(DISTINCT transaction_amt) > 1)::INT AS stddev_amt,
    max(transaction_dt) AS last_dt,
    list_avg(list(transaction_amt ORDER BY transaction_dt DESC, transaction_id DESC, transaction_amt DESC)[:5])
        AS avg_last_5
FROM (SELECT DISTINCT transaction_id, customer_id, transaction_dt, transaction_amt FROM raw_transactions
      WHERE {IS_VALID} AND transaction_amt IS NOT NULL)
GROUP BY customer_id"""

_DELIVERED_EVENTS = "(SELECT DISTINCT transaction_id, customer_id, transaction_dt FROM new_transactions)"

STREAM_BURSTS = f"""
SELECT customer_id, min(transaction_dt) AS start_dt, max(transaction_dt) AS end_dt, count(*) AS n_txns
FROM ({sessionize_sql(_DELIVERED_EVENTS, "< 900000000")}) GROUP BY customer_id, run HAVING n_txns > 1"""

STREAM_HOURLY_MONITOR = """
SELECT date_trunc('hour', transaction_dt) AS hour_start, customer_home_region, count(*) AS n_rows,
    count(*) - count(merchant_category) AS n_null_category, count(*) FILTER (transaction_amt < 0) AS n_negative,
    count(*) FILTER (is_fraud = 1) AS n_fraud,
    count(*) FILTER (merchant_region <> customer_home_region) AS n_out_of_region,
    coalesce(sum(transaction_amt) FILTER (transaction_amt > 0), 0) AS positive_amt
FROM new_transactions GROUP BY hour_start, customer_home_region"""
