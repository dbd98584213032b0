"""Classifier evaluation and threshold tuning.

Operators are model-agnostic: they take *scored* rows with a ``symbol``, the ``actual`` direction
(1 or -1) and ``prob_up``. An up move is the positive class, and division by zero gives null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.defaults import THRESHOLD, Fold
from tickerloom.functions.numbers import exact_product
from tickerloom.functions.probabilities import prob_up, negative_log_likelihood
from tickerloom.operators.joins import salted_join_by_symbol
from tickerloom.operators.ranking import (
    Slicer,
    compute_roc_aucs,
    quantile_slices,
    with_cumulative_counts,
    count_by_score_level,
    single_slice,
)
from tickerloom.operators.rows import filter_period
from tickerloom.schemas import METRICS

SYMBOL_KEY = ("symbol",)
FOLD_COLUMNS = ("train_end", "test_start", "test_end")
CONFUSION_COLUMNS = {
    "tp": "true_positives",
    "fp": "false_positives",
    "tn": "true_negatives",
    "fn": "false_negatives",
}

# Quantiles per class and sketch accuracy for the approximate AUC; see ``estimate_roc_auc``.
AUC_QUANTILES = 1_000
AUC_PERCENTILE_ACCURACY = 4_000


def filter_valid_probabilities(score_log: DataFrame) -> DataFrame:
    """Replace ``probs`` with ``prob_up`` and keep the rows where it is between 0 and 1."""
    scores = score_log.withColumn("prob_up", prob_up(score_log.probs)).drop("probs")
    return scores.filter("prob_up BETWEEN 0 AND 1")


def select_labelled_scores(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Select rows with a valid probability and label, keeping duplicates and ``extra_cols``."""
    labelled = filter_valid_probabilities(score_log).filter("actual IN (1, -1)")
    return labelled.select("score_id", *extra_cols, "actual", "prob_up")


def evaluate_models(
    scored: DataFrame,
    keys: Sequence[str] = SYMBOL_KEY,
    threshold: Column | float = THRESHOLD,
    slicer: Slicer = quantile_slices,
) -> DataFrame:
    """Compute ``n``, ``n_up`` and the six metrics for each group at the given threshold."""
    predicted_up = (F.col("prob_up") >= threshold).cast("int")
    levels = count_by_score_level(scored, keys).withColumns(
        {
            "tp": F.col("ups") * predicted_up,
            "fp": F.col("downs") * predicted_up,
            "loss": _level_log_loss(),
        }
    )
    totals = _aggregate_with_auc(levels, keys, slicer)
    counts = totals.selectExpr("*", "downs - fp AS tn", "ups - tp AS fn")
    return _with_metrics(counts).select(*keys, "n", "n_up", *METRICS)


def evaluate_at_threshold(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute the metrics for each symbol at its own ``threshold``."""
    joined = join_thresholds(scored, thresholds)
    return evaluate_models(joined, ["symbol", "threshold"], F.col("threshold"))


def rolling_evaluation(
    scored: DataFrame,
    folds: Sequence[Fold],
    threshold: float,
    slicer: Slicer = quantile_slices,
) -> DataFrame:
    """Compute the metrics for each symbol in each fold's test window. Folds may overlap."""
    folds_sql = ", ".join(
        f"struct(DATE'{fold.train_end}', DATE'{fold.test_start}', DATE'{fold.test_end}')"
        for fold in dict.fromkeys(folds)
    )
    start_date = min(fold.train_end for fold in folds)
    end_date = max(fold.test_end for fold in folds)
    test_rows = (
        filter_period(scored, start_date, end_date)
        .selectExpr("*", f"inline(array({folds_sql})) AS ({', '.join(FOLD_COLUMNS)})")
        .filter("date BETWEEN test_start AND test_end")
    )
    return evaluate_models(
        test_rows, ["symbol", *FOLD_COLUMNS], threshold, slicer
    ).drop("n_up")


def roc_points(
    scored: DataFrame,
    keys: Sequence[str] = SYMBOL_KEY,
    slicer: Slicer = quantile_slices,
) -> DataFrame:
    """Compute confusion counts and rates per group, using each distinct score as ``threshold``."""
    points = with_cumulative_counts(
        count_by_score_level(scored, keys), keys, slicer
    ).selectExpr(
        "*",
        "prob_up AS threshold",
        "ups_reached AS tp",
        "downs_reached AS fp",
        "n_down - downs_reached AS tn",
        "n_up - ups_reached AS fn",
    )
    return with_youden_index(points)


def roc_curve(points: DataFrame) -> DataFrame:
    """Project each symbol's ROC points to the published schema."""
    curve = points.select(
        "symbol", "threshold", *CONFUSION_COLUMNS, "recall", "fpr", "youden_j"
    )
    return curve.withColumnsRenamed(CONFUSION_COLUMNS)


def with_youden_index(counts: DataFrame) -> DataFrame:
    """Add ``recall``, the false positive rate ``fpr`` and their difference, ``youden_j``."""
    recall = F.expr("try_divide(tp, tp + fn)")
    fpr = F.expr("try_divide(fp, fp + tn)")
    return counts.withColumns({"recall": recall, "fpr": fpr, "youden_j": recall - fpr})


def select_best_threshold(points: DataFrame) -> DataFrame:
    """Select the ROC point that maximizes Youden's J for each symbol with both classes.

    Points are compared in integer arithmetic so that ties are exact, and the highest threshold
    breaks a tie. The result has the point's confusion counts, rates and all six metrics.
    """
    scaled_j = exact_product(points.tp, points.n_down) - exact_product(
        points.fp, points.n_up
    )
    sort_key = F.struct(scaled_j, "threshold")
    best = (
        points.filter("n_up > 0 AND n_down > 0")
        .groupBy("symbol")
        .agg(
            F.max_by(F.struct("threshold", *CONFUSION_COLUMNS), sort_key).alias("best"),
            F.sum(_level_log_loss()).alias("loss"),
            F.expr(
                "sum(downs * (tp - ups / 2)) / max(double(n_up) * n_down) AS roc_auc"
            ),
        )
        .select("symbol", "best.*", "loss", "roc_auc")
    )
    return with_youden_index(_with_metrics(best))


def join_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join each symbol's ``threshold`` to its scored rows, dropping unmatched symbols."""
    return salted_join_by_symbol(scored, thresholds.select("symbol", "threshold"))


def confusion_counts(threshold: float = THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``tn`` and ``fn`` at a threshold."""
    predicted_up = f"prob_up >= {threshold}D"
    return [
        F.expr(f"count_if(actual = 1 AND {predicted_up}) AS tp"),
        F.expr(f"count_if(actual = -1 AND {predicted_up}) AS fp"),
        F.expr(f"count_if(actual = -1 AND NOT {predicted_up}) AS tn"),
        F.expr(f"count_if(actual = 1 AND NOT {predicted_up}) AS fn"),
    ]


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot each symbol's confusion counts at its ``threshold`` to one row per actual direction."""
    return counts.selectExpr(
        "symbol",
        "stack(2, 1, threshold, fn, tp, -1, threshold, tn, fp) "
        "AS (actual, threshold, predicted_down, predicted_up)",
    )


def estimate_roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``roc_auc`` per group to within 0.0015 without sorting; ``n_up`` and ``n_down`` are exact.

    Each class is approximated by evenly spaced quantiles from a mergeable sketch, so the error in
    its CDF is at most ``1 / (2 * AUC_QUANTILES) + 1 / AUC_PERCENTILE_ACCURACY``. The AUC error is
    bounded by the sum of that for both classes, even with tied or clustered scores.
    """
    midpoints_sql = ", ".join(
        f"{(k + 0.5) / AUC_QUANTILES}D" for k in range(AUC_QUANTILES)
    )
    class_quantiles = scored.groupBy(*keys, "actual").agg(
        F.count("*").alias("n"),
        F.expr(
            f"percentile_approx(prob_up, array({midpoints_sql}), {AUC_PERCENTILE_ACCURACY}) AS quantiles"
        ),
    )
    levels = (
        class_quantiles.selectExpr(
            *keys, "actual", "n", "posexplode(quantiles) AS (position, prob_up)"
        )
        .groupBy(*keys, "prob_up")
        .agg(
            F.expr("count_if(actual = 1) AS ups"),
            F.expr("count_if(actual = -1) AS downs"),
            F.expr("sum(if(position = 0 AND actual = 1, n, 0)) AS n_up"),
            F.expr("sum(if(position = 0 AND actual = -1, n, 0)) AS n_down"),
        )
    )
    return _aggregate_with_auc(levels, keys, single_slice).select(
        *keys, "n_up", "n_down", "roc_auc"
    )


def _aggregate_with_auc(
    levels: DataFrame, keys: Sequence[str], slicer: Slicer
) -> DataFrame:
    """Sum the per-score values in each group and add the group's ``roc_auc``."""
    class_count_cols = {"roc_auc": ("ups", "downs")}
    return compute_roc_aucs(levels, keys, "prob_up", slicer, class_count_cols)


def _level_log_loss() -> Column:
    prob = F.col("prob_up")
    return F.col("ups") * negative_log_likelihood(prob) + F.col(
        "downs"
    ) * negative_log_likelihood(1 - prob)


def _with_metrics(counts: DataFrame) -> DataFrame:
    """Derive the class sizes and five metrics from confusion counts and the summed ``loss``."""
    return counts.selectExpr(
        "*",
        "tp + fp + tn + fn AS n",
        "tp + fn AS n_up",
        "fp + tn AS n_down",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "(tp + tn) / (tp + fp + tn + fn) AS accuracy",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1_score",
        "loss / (tp + fp + tn + fn) AS log_loss",
    ).drop("loss")
