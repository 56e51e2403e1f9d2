"""DuckDB reference SQL for ``gate_drill``. The other synthetic data queries are random, so they have none."""

from cardsentry.queries.upstream_sql import HISTORY_CTES

# With more than 250 clean rows but fewer than 60 positive amounts, the negative amount count depends on the sample.
GATE_DRILL = f"""{HISTORY_CTES}
SELECT *, planted AS found FROM (
    SELECT unnest(['duplicate_transaction_id', 'null_merchant_category', 'negative_transaction_amt']) AS reason,
        unnest([least(250, n), least(400, n + least(250, n)), least(60, if(n <= 250, 2, 1) * n_positive)]) AS planted
    FROM (SELECT count(*) AS n, count(*) FILTER (transaction_amt > 0) AS n_positive FROM clean))"""
