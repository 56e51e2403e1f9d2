"""Evaluation metrics for fraud flags and scores, for any DataFrame with an ``is_fraud`` label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    stack,
    struct,
)

from cardsentry.functions.numbers import ratio_or_zero, sum_or_zero
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.ordered import Ordered
from cardsentry.sources.scratch import materialize

DECISION_THRESHOLD = 0.5
SWEEP_THRESHOLDS = (0.10, 0.25, 0.40, 0.50, 0.60, 0.75, 0.90, 0.95)
REPORT_DECIMALS = 3

OUTCOMES = ("tn", "fp", "fn", "tp")
RATES = ("flag_rate", "precision", "recall", "f1")

BINS_PER_LOG_ODDS = 256
MAX_LOG_ODDS = 40


def compute_detector_metrics(
    df: DataFrame, detectors: Mapping[str | float, Column], name_col: str = "model"
) -> DataFrame:
    """Compute each detector's confusion counts and ``RATES`` in one scan. Rates with a zero denominator are 0."""
    is_fraud = col("is_fraud") == 1
    counts = [
        struct(
            lit(name).alias(name_col),
            count_if(flags).alias("flagged"),
            count_if(flags & is_fraud).alias("tp"),
        )
        for name, flags in detectors.items()
    ]
    totals_df = df.agg(
        count("*").alias("n"),
        count_if(is_fraud).alias("fraud"),
        array(*counts).alias("counts"),
    )
    return totals_df.select("n", "fraud", inline("counts")).select(
        name_col,
        expr("n - fraud - flagged + tp AS tn"),
        expr("flagged - tp AS fp"),
        expr("fraud - tp AS fn"),
        "tp",
        ratio_or_zero("flagged", "n").alias("flag_rate"),
        ratio_or_zero("tp", "flagged").alias("precision"),
        ratio_or_zero("tp", "fraud").alias("recall"),
        ratio_or_zero(expr("2 * tp"), expr("flagged + fraud")).alias("f1"),
    )


def round_metrics(*columns: str) -> list[Column]:
    """Round metric columns to ``REPORT_DECIMALS`` for reporting."""
    return [F.round(column, REPORT_DECIMALS).alias(column) for column in columns]


def confusion_metrics(df: DataFrame, is_flagged: Column) -> DataFrame:
    """Return the confusion matrix and unrounded rates for a single detector."""
    return compute_detector_metrics(df, {"only": is_flagged}).select(*OUTCOMES, *RATES)


def compare_detectors(df: DataFrame, detectors: Mapping[str, Column]) -> DataFrame:
    """Compare the precision, recall and F1 of detectors on the same rows, each at its own threshold."""
    return compute_detector_metrics(df, detectors).select(
        "model", *round_metrics("precision", "recall", "f1")
    )


def threshold_sweep(
    df: DataFrame, score_col: str, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Return the flag rate, precision, recall and F1 from flagging scores at or above each threshold."""
    detectors = {
        float(threshold): col(score_col) >= threshold for threshold in thresholds
    }
    return compute_detector_metrics(df, detectors, "threshold").select(
        "threshold", *round_metrics(*RATES)
    )


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    n = tn + fp + fn + tp

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        f1 = ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg)
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            f1,
        ]

    legitimate = compute_class_metrics(tn, fn, fp)
    fraud = compute_class_metrics(tp, fp, fn)
    null_metric = lit(None).cast("double")
    report_rows = {
        "0": (*legitimate, tn + fp),
        "1": (*fraud, tp + fn),
        "accuracy": (null_metric, null_metric, ratio_or_zero(tn + tp, n), n),
        "macro avg": (*((a + b) / 2 for a, b in zip(legitimate, fraud)), n),
        "weighted avg": (
            *(
                ratio_or_zero(a * (tn + fp) + b * (tp + fn), n)
                for a, b in zip(legitimate, fraud)
            ),
            n,
        ),
    }
    cells = [
        cell
        for label, metrics in report_rows.items()
        for cell in (lit(label), *metrics)
    ]
    stack_expr = stack(lit(len(report_rows)), *cells).alias(
        "label", "precision", "recall", "f1", "support"
    )
    return confusion_df.select(*by, stack_expr).select(
        *by, "label", *round_metrics("precision", "recall", "f1"), "support"
    )


def cumulative_counts_by_score(
    df: DataFrame, score_col: str, by: Sequence[str] = (), n_rows: int | None = None
) -> Ordered:
    """Count rows and fraud per distinct score, with running totals in descending score order.

    ``new_rows`` and ``new_fraud`` count the rows with exactly that ``threshold``; ``n_flagged`` and ``tp``
    are their running totals. Ties are aggregated before the shuffle, and running totals are computed in slices.
    Passing ``n_rows``, an upper bound on the number of distinct scores, avoids a count.
    """
    score_counts_df = materialize(
        df.groupBy(*by, col(score_col).alias("threshold")).agg(
            count("*").alias("new_rows"), F.sum("is_fraud").alias("new_fraud")
        )
    )
    descending = Ordered.by(
        score_counts_df, by, [-col("threshold")], few_groups=True, n_rows=n_rows
    )
    return descending.running_sums(n_flagged=col("new_rows"), tp=col("new_fraud"))


def precision_recall_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Compute precision and recall using each distinct score as the threshold."""
    counts = (
        cumulative_counts_by_score(df, score_col)
        .numbered("point")
        .group_totals(n_fraud=F.sum("new_fraud"))
    )
    return counts.rows.select(
        "point",
        "threshold",
        "n_flagged",
        "tp",
        expr("tp / n_flagged AS precision"),
        ratio_or_zero("tp", "n_fraud").alias("recall"),
    )


def average_precision(
    df: DataFrame, score_col: str, by: Sequence[str] = (), n_rows: int | None = None
) -> DataFrame:
    """Return ``n``, ``n_fraud`` and ``pr_auc``, the stepwise area under the precision-recall curve (0 if no fraud)."""
    return (
        cumulative_counts_by_score(df, score_col, by, n_rows)
        .rows.groupBy(*by)
        .agg(
            sum_or_zero("new_rows").alias("n"),
            sum_or_zero("new_fraud").alias("n_fraud"),
            _average_precision_expr(),
        )
    )


def approx_average_precision(
    df: DataFrame, score_col: str, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate ``average_precision`` within ``tolerance`` by grouping probabilities into fixed bins in one scan.

    Rows in the same bin are treated as ties. The best- and worst-case orderings within each bin bound the error.
    Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    log_odds = f"coalesce(ln({score_col}) - ln(1 - {score_col}), IF({score_col} > 0.5, {MAX_LOG_ODDS}, -{MAX_LOG_ODDS}))"
    bins_df = df.groupBy(
        *by,
        expr(
            f"floor(greatest({log_odds}, -{MAX_LOG_ODDS}) * {BINS_PER_LOG_ODDS}) AS bin"
        ),
    ).agg(
        count("*").alias("new_rows"),
        F.sum("is_fraud").alias("new_fraud"),
        (F.min(score_col) < F.max(score_col)).alias("is_mixed"),
    )
    window = Window.partitionBy(*by).orderBy(desc("bin"))
    max_precision = "tp / (n_flagged - new_rows + new_fraud)"
    min_precision = "(tp - new_fraud + 1) / (n_flagged - new_fraud + 1)"
    error_bound = (
        f"greatest({max_precision} - tp / n_flagged, tp / n_flagged - {min_precision})"
    )
    estimates_df = materialize(
        bins_df.withColumns(
            {
                "n_flagged": F.sum("new_rows").over(window),
                "tp": F.sum("new_fraud").over(window),
            }
        )
        .groupBy(*by)
        .agg(
            F.sum("new_rows").alias("n"),
            F.sum("new_fraud").alias("n_fraud"),
            _average_precision_expr(),
            expr(
                f"sum(IF(is_mixed AND new_fraud > 0, new_fraud * {error_bound}, 0)) AS doubt"
            ),
        )
    )
    exceeds_tolerance = col("doubt") > tolerance * col("n_fraud")
    accepted_df = estimates_df.where(~exceeds_tolerance).drop("doubt")
    fallback_df = estimates_df.where(exceeds_tolerance)
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.union(
        average_precision(
            join_on_keys(df, fallback_df, by, "left_semi") if by else df, score_col, by
        )
    )


def gains_table(df: DataFrame, score_col: str, n_bands: int = 100) -> DataFrame:
    """Rank rows by score into equal-sized bands and return each band's scores, observed fraud and cumulative recall."""
    df = materialize(df.select("transaction_id", "is_fraud", score_col))
    n_rows, n_fraud = df.agg(count("*"), sum_or_zero("is_fraud")).first()
    ranking = Ordered.by(df, [], [-col(score_col), "transaction_id"], n_rows=n_rows)
    return (
        ranking.running_sums(position=lit(1), fraud_so_far=col("is_fraud"))
        .rows.groupBy(
            expr(f"int(1 + {n_bands} * (position - 1) DIV {max(n_rows, 1)}) AS band")
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum("is_fraud").alias("n_fraud"),
            F.min(score_col).alias("min_score"),
            avg(score_col).alias("mean_score"),
            avg("is_fraud").alias("fraud_rate"),
            ratio_or_zero(F.max("fraud_so_far"), lit(n_fraud)).alias(
                "cumulative_recall"
            ),
        )
    )


def _average_precision_expr() -> Column:
    return ratio_or_zero(
        expr("sum(new_fraud * (tp / n_flagged))"), F.sum("new_fraud")
    ).alias("pr_auc")
