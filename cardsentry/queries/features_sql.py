"""Reference implementations of the feature queries in DuckDB SQL."""

from cardsentry.queries.upstream_sql import HISTORY_CTES

BUILD_FEATURES = f"{HISTORY_CTES} FROM features"

CLASS_SEPARATION = f"""{HISTORY_CTES}
SELECT is_fraud, count(*) AS n,
    (2000 * sum(txns_last_1hr) + n) // (2 * n) / 1000 AS avg_txns_last_1hr,
    (2000 * sum(txns_last_24hr) + n) // (2 * n) / 1000 AS avg_txns_last_24hr,
    (20 * sum(minutes_since_last_txn) + count(minutes_since_last_txn)) // (2 * count(minutes_since_last_txn)) / 10
        AS avg_minutes_since_last_txn,
    (2000 * sum(is_late_night) + n) // (2 * n) / 1000 AS pct_late_night,
    (2000 * sum(is_out_of_region) + n) // (2 * n) / 1000 AS pct_out_of_region
FROM features GROUP BY is_fraud"""

POINT_IN_TIME_ZSCORE = f"""{HISTORY_CTES}
SELECT transaction_id, customer_id, count(transaction_amt) OVER past AS n_prior,
    mean(transaction_amt) OVER past AS prior_mean,
    if(min(transaction_amt) OVER past < max(transaction_amt) OVER past,
       (transaction_amt - prior_mean) / stddev_samp(transaction_amt) OVER past, NULL) AS zscore
FROM clean
WINDOW past AS (PARTITION BY customer_id ORDER BY transaction_dt RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)"""

_FILLED = f"""{HISTORY_CTES},
filled AS (
    SELECT * REPLACE (
        coalesce(minutes_since_last_txn, max(minutes_since_last_txn) OVER ()) AS minutes_since_last_txn,
        coalesce(rolling_avg_amt_prior_5txns, transaction_amt) AS rolling_avg_amt_prior_5txns,
        coalesce(amt_zscore_vs_customer_baseline, 0) AS amt_zscore_vs_customer_baseline)
    FROM features),
levels AS (
    SELECT list_sort(list_distinct(list(card_type))) AS cards,
        list_sort(list_distinct(list(merchant_category))) AS categories,
        list_sort(list_distinct(list(product_line))) AS products
    FROM clean)"""

_ONE_HOT = """flatten([[(level IS NOT DISTINCT FROM card_type)::INT FOR level IN cards],
    [(level IS NOT DISTINCT FROM merchant_category)::INT FOR level IN categories],
    [(level IS NOT DISTINCT FROM product_line)::INT FOR level IN products]])"""

IMPUTE_FEATURES = f"""{_FILLED}
SELECT transaction_id, transaction_amt, minutes_since_last_txn, rolling_avg_amt_prior_5txns,
    amt_zscore_vs_customer_baseline
FROM filled"""

FEATURE_MATRIX = f"""{_FILLED}
SELECT transaction_id, (numbers || {_ONE_HOT})::DOUBLE[] AS features, is_fraud
FROM (SELECT *, [transaction_amt, merchant_distance_miles, txns_last_1hr, txns_last_24hr, minutes_since_last_txn,
                 rolling_avg_amt_prior_5txns, amt_zscore_vs_customer_baseline, is_out_of_region,
                 is_late_night] AS numbers
      FROM filled), levels
WHERE list_count(numbers) = 9"""

STANDARDIZE_FEATURES = f"""
WITH entries AS (
    SELECT transaction_id, unnest(features) AS value, generate_subscripts(features, 1) AS place
    FROM ({FEATURE_MATRIX})),
scaling AS (
    SELECT place, mean(value) AS center, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM entries GROUP BY place)
SELECT transaction_id, list((value - center) / scale ORDER BY place) AS scaled
FROM entries JOIN scaling USING (place) GROUP BY transaction_id"""

ONE_HOT_FROZEN_LEVELS = f"""{_FILLED}
SELECT transaction_id, delivered_at, {_ONE_HOT} AS encoded,
    (list_count([card_type, merchant_category, product_line]) - coalesce(list_sum(encoded), 0))::INT AS n_unseen
FROM new_transactions, levels"""

SPLIT_SUMMARY = f"""{HISTORY_CTES},
classes AS (
    SELECT is_fraud, count(*) AS size, sum(size) OVER () AS total, (3 * total + 9) // 10 AS n_test
    FROM clean GROUP BY is_fraud),
quotas AS (
    SELECT is_fraud, size, n_test * size // total
        + (row_number() OVER (ORDER BY mod(n_test * size, total) DESC, is_fraud)
           <= n_test - sum(n_test * size // total) OVER ())::INT AS quota
    FROM classes)
SELECT split, sum(assigned)::BIGINT AS n, sum(assigned * is_fraud)::BIGINT AS n_fraud, n_fraud / n AS fraud_rate
FROM (SELECT is_fraud, unnest(['test', 'train']) AS split, unnest([quota, size - quota]) AS assigned FROM quotas)
GROUP BY split HAVING n > 0"""

TIME_BASED_SPLIT = f"""{HISTORY_CTES}
SELECT transaction_id, transaction_dt, is_fraud,
    if(rank() OVER (ORDER BY transaction_dt) <= (7 * count(*) OVER () + 9) // 10, 'train', 'test') AS split
FROM clean"""

BALANCED_WEIGHTS = f"""{HISTORY_CTES}
SELECT transaction_id, is_fraud,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS weight
FROM clean"""
