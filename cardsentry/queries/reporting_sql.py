"""DuckDB reference SQL for the reporting queries."""

from cardsentry import schemas
from cardsentry.queries.upstream_sql import HISTORY_CTES

_COUNTS = """count(transaction_id) AS n, count(*) FILTER (is_fraud = 1) AS n_fraud,
    count(*) FILTER (lr_flagged = 1) AS n_flagged, count(*) FILTER (is_fraud * lr_flagged = 1) AS tp"""

_MEASURES = """n_fraud / nullif(n, 0) AS fraud_rate, tp / nullif(n_flagged, 0) AS "precision",
    tp / nullif(n_fraud, 0) AS recall"""


def sessionize_sql(relation: str, gap_condition: str) -> str:
    """Build SQL that adds a per-customer session number, ``run``, to ``relation``.

    A session continues while the gap to the previous transaction, in microseconds, satisfies ``gap_condition``.
    """
    return f"""
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY transaction_dt) AS run
    FROM (SELECT *, (epoch_us(transaction_dt) - epoch_us(lag(transaction_dt) OVER (
              PARTITION BY customer_id ORDER BY transaction_dt)) {gap_condition}) IS NOT TRUE AS opens
          FROM {relation})"""


MART_SUPPLIED_MODEL = f"{HISTORY_CTES} FROM mart"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({f.name}, '') AS {f.name}"
    for f in schemas.MART
    if f.dataType == schemas.TEXT
)

EXPORT_MART_CSV = f"{HISTORY_CTES} SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM mart"

MART_SUMMARY = f"""{HISTORY_CTES}
SELECT count(*) AS n, count(*) FILTER (lr_flagged = 1) AS flagged, flagged / nullif(n, 0) AS flag_rate,
    count(*) FILTER (is_fraud = 1) AS fraud, fraud / nullif(n, 0) AS fraud_rate
FROM mart"""

DASHBOARD_MEASURES = f"""{HISTORY_CTES}
SELECT *, {_MEASURES} FROM (
    SELECT coalesce(nullif(concat_ws(',',
            if(grouping(customer_home_region) = 0, 'customer_home_region', NULL),
            if(grouping(product_line) = 0, 'product_line', NULL),
            if(grouping(card_type) = 0, 'card_type', NULL),
            if(grouping(merchant_category) = 0, 'merchant_category', NULL)), ''), 'all') AS grouped_by,
        customer_home_region, product_line, card_type, merchant_category, {_COUNTS}
    FROM mart GROUP BY CUBE (customer_home_region, product_line, card_type, merchant_category))
WHERE n > 0"""

SOUTH_ROLE_VIEW = f"{HISTORY_CTES} FROM mart WHERE customer_home_region = 'South'"

USER_SCOPED_MEASURES = f"""{HISTORY_CTES},
granted AS (
    SELECT DISTINCT translate(user_principal, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS user_principal, home_region
    FROM region_grants)
SELECT user_principal, n_regions, n, n_customers, n_fraud, n_flagged, {_MEASURES}
FROM (SELECT user_principal, count(DISTINCT home_region) AS n_regions, count(DISTINCT customer_id) AS n_customers,
          {_COUNTS}
      FROM granted LEFT JOIN mart ON customer_home_region = home_region GROUP BY user_principal)"""

DAILY_TREND = f"""{HISTORY_CTES}
SELECT customer_home_region, transaction_date, n, n_fraud, n_flagged, fraud_amt,
    sum(n_fraud) OVER week / sum(n) OVER week AS fraud_rate_7d,
    sum(tp) OVER week / nullif(sum(n_flagged) OVER week, 0) AS precision_7d,
    sum(tp) OVER week / nullif(sum(n_fraud) OVER week, 0) AS recall_7d
FROM (SELECT customer_home_region, transaction_date, {_COUNTS},
          coalesce(sum(transaction_amt) FILTER (is_fraud = 1), 0) AS fraud_amt
      FROM mart GROUP BY customer_home_region, transaction_date)
WINDOW week AS (PARTITION BY customer_home_region ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING)"""

DAILY_REVIEW_QUEUE = f"""{HISTORY_CTES}
SELECT transaction_date,
    (row_number() OVER (PARTITION BY transaction_date
                        ORDER BY lr_fraud_score DESC, transaction_amt DESC, transaction_id))::INT AS place,
    customer_id, transaction_id, transaction_amt, lr_fraud_score, n_flagged
FROM (SELECT *, count(*) FILTER (lr_flagged = 1) OVER (PARTITION BY transaction_date, customer_id) AS n_flagged
      FROM mart WHERE lr_fraud_score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_date, customer_id
                                 ORDER BY lr_fraud_score DESC, transaction_amt DESC, transaction_id) = 1)
QUALIFY place <= 25"""

ALERT_EXPLANATIONS = f"""{HISTORY_CTES}
SELECT transaction_id, feature, feature_value, round(weight * feature_value, 6) AS contribution,
    (row_number() OVER (PARTITION BY transaction_id ORDER BY contribution DESC, input_order))::INT AS place
FROM (SELECT transaction_id, unnest(range(5)) AS input_order, unnest([2.5, -0.25, 2, 0.8, 0.003]) AS weight,
          unnest(['txns_last_1hr', 'txns_last_24hr', 'is_out_of_region', 'is_late_night', 'transaction_amt'])
              AS feature,
          unnest([txns_last_1hr, txns_last_24hr, is_out_of_region, is_late_night, transaction_amt])
              AS feature_value
      FROM mart WHERE lr_flagged = 1)"""

CUSTOMER_RISK_PROFILE = f"""{HISTORY_CTES}
SELECT customer_id, count(transaction_id) AS n_txns, count(*) FILTER (lr_flagged = 1) AS n_flagged,
    count(*) FILTER (is_fraud = 1) AS n_fraud, median(transaction_amt) AS median_amt,
    mean(transaction_amt) / nullif(avg_txn_amt, 0) AS spend_ratio, max(txns_last_1hr) AS peak_txns_last_1hr,
    max(lr_fraud_score) AS max_score, max(transaction_dt) AS last_dt
FROM raw_customers LEFT JOIN mart USING (customer_id) GROUP BY customer_id, avg_txn_amt"""

TRANSACTION_BURSTS = f"""{HISTORY_CTES}
SELECT customer_id, min(transaction_dt) AS start_dt, max(transaction_dt) AS end_dt, count(*) AS n_txns,
    count(*) FILTER (is_fraud = 1) AS n_fraud, coalesce(sum(transaction_amt), 0) AS total_amt,
    count(DISTINCT merchant_region) AS n_regions
FROM ({sessionize_sql("clean", "< 900000000")}) GROUP BY customer_id, run HAVING n_txns > 1"""

FRAUD_EPISODE_CATCH = f"""{HISTORY_CTES}
SELECT customer_id, min(transaction_dt) AS start_dt, count(*) AS n_txns,
    min(transaction_id) FILTER (lr_flagged = 1 AND alerts = 1) AS first_alert_id,
    min(transaction_dt) FILTER (lr_flagged = 1 AND alerts = 1) AS first_alert_dt,
    count(*) FILTER (alerts = 0) AS missed_txns, coalesce(sum(transaction_amt), 0) AS total_amt,
    coalesce(sum(transaction_amt) FILTER (alerts = 0), 0) AS missed_amt
FROM (SELECT *, sum(lr_flagged) OVER (PARTITION BY customer_id, run ORDER BY transaction_dt, transaction_id) AS alerts
      FROM ({sessionize_sql("(FROM mart WHERE is_fraud = 1)", "<= 3600000000")}))
GROUP BY customer_id, run"""

CARD_TESTING_FOLLOWUPS = f"""{HISTORY_CTES}
SELECT large.transaction_id, large.customer_id, large.transaction_amt, large.is_fraud, count(*) AS n_probes,
    last(probe.transaction_id ORDER BY probe.transaction_dt, probe.transaction_id) AS probe_id,
    max(probe.transaction_dt) AS probe_dt
FROM clean large JOIN raw_customers USING (customer_id)
JOIN clean probe ON probe.customer_id = large.customer_id AND probe.transaction_amt BETWEEN 1 AND 5
    AND probe.transaction_dt < large.transaction_dt
    AND probe.transaction_dt + INTERVAL 60 MINUTES >= large.transaction_dt
WHERE avg_txn_amt > 0 AND large.transaction_amt > 5
    AND round(large.transaction_amt * 100) >= 3 * round(avg_txn_amt * 100)
GROUP BY ALL"""

AMOUNT_PATTERN_RECALL = f"""{HISTORY_CTES}
SELECT is_fraud, pattern, count(*) AS n, count(*) FILTER (lr_flagged = 1) AS n_flagged,
    n / sum(n) OVER (PARTITION BY is_fraud) AS class_share, n_flagged / n AS flag_rate
FROM (SELECT is_fraud, lr_flagged, CASE
          WHEN transaction_amt IS NULL THEN 'missing'
          WHEN transaction_amt BETWEEN 1 AND 5 THEN 'micro'
          WHEN transaction_amt IN (100, 200, 500, 1000, 1500) THEN 'round'
          WHEN avg_txn_amt > 0 AND round(transaction_amt * 100)
              BETWEEN 3 * round(avg_txn_amt * 100) AND 8 * round(avg_txn_amt * 100) THEN 'outlier'
          ELSE 'other' END AS pattern
      FROM mart LEFT JOIN raw_customers USING (customer_id))
GROUP BY is_fraud, pattern"""
