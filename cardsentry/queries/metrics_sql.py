"""DuckDB reference SQL for the metric queries."""

from cardsentry.queries.upstream_sql import HISTORY_CTES

_SCORED = f"""{HISTORY_CTES},
scored AS (
    SELECT transaction_id, lr_fraud_score AS score, is_fraud = 1 AS fraud,
        is_out_of_region = 1 AND transaction_amt >= 100 AS by_rule
    FROM mart WHERE lr_fraud_score IS NOT NULL),
totals AS (
    SELECT count(*) AS n, count(*) FILTER (fraud) AS n_fraud, count(*) FILTER (by_rule) AS n_by_rule,
        list(score ORDER BY score) AS scores
    FROM scored),
curve AS (
    SELECT row_number() OVER down AS point, score AS threshold, count(*) FILTER (fraud) AS new_fraud,
        (sum(count(*)) OVER down)::BIGINT AS n_flagged, (sum(new_fraud) OVER down)::BIGINT AS tp
    FROM scored GROUP BY score WINDOW down AS (ORDER BY score DESC))"""

_OUTCOMES = """count(*) FILTER (NOT flagged AND NOT fraud) AS tn, count(*) FILTER (flagged AND NOT fraud) AS fp,
    count(*) FILTER (NOT flagged AND fraud) AS fn, count(*) FILTER (flagged AND fraud) AS tp"""

_FRACTIONS = {
    "flag_rate": ("tp + fp", "tn + fp + fn + tp"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
_RATES = ", ".join(
    f'coalesce(({num}) / nullif({den}, 0), 0) AS "{name}"'
    for name, (num, den) in _FRACTIONS.items()
)
_ROUNDED_RATES = ", ".join(
    f'coalesce((2000 * ({num}) + {den}) // nullif(2 * ({den}), 0), 0) / 1000 AS "{name}"'
    for name, (num, den) in _FRACTIONS.items()
)


def _quantile(numerator: str, denominator: str) -> str:
    lower_index = f"1 + (n - 1) * ({numerator}) // {denominator}"
    fraction = f"mod((n - 1) * ({numerator}), {denominator}) / {denominator}"
    return f"scores[{lower_index}] + {fraction} * (scores[least({lower_index} + 1, n)] - scores[{lower_index}])"


CONFUSION_METRICS = f"""{_SCORED}
SELECT *, {_RATES} FROM (SELECT {_OUTCOMES} FROM (SELECT fraud, score >= 0.5 AS flagged FROM scored))"""

CLASSIFICATION_REPORT = f"""
WITH outcomes AS ({CONFUSION_METRICS}),
classes AS (
    SELECT label, tp, tp + fn AS support, {_RATES}
    FROM (SELECT '1' AS label, tn, fp, fn, tp FROM outcomes UNION ALL SELECT '0', tp, fn, fp, tn FROM outcomes))
SELECT label, round("precision", 3) AS "precision", round(recall, 3) AS recall, round(f1, 3) AS f1,
    support::BIGINT AS support
FROM (SELECT label, "precision", recall, f1, support FROM classes
      UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / greatest(sum(support), 1), sum(support) FROM classes
      UNION ALL SELECT 'macro avg', mean("precision"), mean(recall), mean(f1), sum(support) FROM classes
      UNION ALL
      SELECT 'weighted avg', sum("precision" * support) / greatest(sum(support), 1),
          sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
          sum(support)
      FROM classes)"""

AVERAGE_PRECISION = f"""{_SCORED}
SELECT n, n_fraud, coalesce((SELECT sum(new_fraud * tp / n_flagged) FROM curve) / nullif(n_fraud, 0), 0) AS pr_auc
FROM totals"""

PRECISION_RECALL_CURVE = f"""{_SCORED}
SELECT point, threshold, n_flagged, tp, tp / n_flagged AS "precision",
    tp / (SELECT greatest(n_fraud, 1) FROM totals) AS recall
FROM curve"""

THRESHOLD_SWEEP = f"""{_SCORED}
SELECT threshold, {_ROUNDED_RATES} FROM (
    SELECT threshold, {_OUTCOMES} FROM (
        SELECT threshold, fraud, score >= threshold AS flagged
        FROM (SELECT unnest([0.10, 0.25, 0.40, 0.50, 0.60, 0.75, 0.90, 0.95]::DOUBLE[]) AS threshold)
        LEFT JOIN scored ON true)
    GROUP BY threshold)"""

GAINS_TABLE = f"""{_SCORED}
SELECT band, count(*) AS n_rows, count(*) FILTER (fraud) AS n_fraud, min(score) AS min_score,
    mean(score) AS mean_score, n_fraud / n_rows AS fraud_rate,
    sum(n_fraud) OVER (ORDER BY band) / greatest(sum(n_fraud) OVER (), 1) AS cumulative_recall
FROM (SELECT *, (1 + 100 * (row_number() OVER (ORDER BY score DESC, transaction_id) - 1) // count(*) OVER ())::INT
          AS band
      FROM scored)
GROUP BY band"""

COMPARE_MODELS = f"""{_SCORED}
SELECT model, "precision", recall, f1 FROM (
    SELECT model, {_ROUNDED_RATES} FROM (
        SELECT 'logistic' AS model, {_OUTCOMES} FROM (SELECT fraud, score >= 0.5 AS flagged FROM scored)
        UNION ALL SELECT 'rule', {_OUTCOMES} FROM (SELECT fraud, by_rule AS flagged FROM scored)))"""

COMPARE_MATCHED = f"""{_SCORED},
cutoff AS (SELECT {_quantile("n - n_by_rule", "nullif(n, 0)")} FROM totals)
SELECT model, threshold, {_ROUNDED_RATES} FROM (
    SELECT 'logistic_matched' AS model, (FROM cutoff) AS threshold, {_OUTCOMES}
    FROM (SELECT fraud, score >= (FROM cutoff) AS flagged FROM scored)
    UNION ALL SELECT 'rule', NULL, {_OUTCOMES} FROM (SELECT fraud, by_rule AS flagged FROM scored))"""

MATCHED_THRESHOLD = f"""{_SCORED}
SELECT target_per_10k, threshold, len([s FOR s IN scores IF s >= threshold]) AS n_flagged, n_flagged / n AS flag_rate
FROM (SELECT *, {_quantile("10000 - target_per_10k", "10000")} AS threshold
      FROM (SELECT *, unnest([50, 100, 250, 500, 1000]) AS target_per_10k FROM totals WHERE n > 0))"""

COST_OPTIMAL_THRESHOLD = f"""{_SCORED}
SELECT scenario_id, threshold, n_flagged, n_flagged - tp AS fp, n_fraud - tp AS fn,
    fn * missed_fraud_cost + fp * false_alarm_cost AS total_cost
FROM (SELECT threshold, n_flagged, tp FROM curve UNION ALL SELECT NULL, 0, 0),
    (SELECT n, n_fraud FROM totals), cost_scenarios
WHERE coalesce(n_flagged * 10000 <= reviews_per_10k * n, true)
QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY total_cost, n_flagged) = 1"""
