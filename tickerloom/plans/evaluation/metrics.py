"""Classification metrics and ROC curves for logged scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import (
    EVAL_END,
    FOLD_THRESHOLD,
    THRESHOLD,
    TRAIN_END,
    WEEKLY_FOLDS,
    Fold,
)
from tickerloom.functions.dates import utc_date
from tickerloom.operators import evaluation
from tickerloom.plans.inputs import read_scores
from tickerloom.schemas import DAY_KEY

__all__ = [
    "holdout_metrics",
    "rolling_fold_metrics",
    "roc_curve",
    "pooled_roc_curve",
    "approx_roc_auc",
]


def holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute the six classification metrics for each symbol on the holdout set."""
    scores = read_scores(spark, data_dir, train_end, eval_end)
    return evaluation.evaluate_models(scores, threshold=threshold).drop("n_up")


def rolling_fold_metrics(
    spark: SparkSession,
    data_dir: str,
    folds: Sequence[Fold] = WEEKLY_FOLDS,
    threshold: float = FOLD_THRESHOLD,
) -> DataFrame:
    """Compute each symbol's metrics over consecutive test folds, without retraining."""
    scores = read_scores(spark, data_dir, keep=DAY_KEY)
    return evaluation.rolling_evaluation(scores, folds, threshold)


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Compute each symbol's holdout ROC curve and Youden's J, with one point per distinct score."""
    scores = read_scores(spark, data_dir, train_end, eval_end)
    return evaluation.roc_curve(evaluation.roc_points(scores))


def pooled_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single exact ROC and precision-recall curve across all symbols and dates.

    The only unpartitioned step processes per-slice totals: a few thousand rows for any log size.
    """
    points = evaluation.roc_points(read_scores(spark, data_dir, keep=()), keys=())
    return points.selectExpr(
        "threshold",
        "tp AS true_positives",
        "fp AS false_positives",
        "recall",
        "fpr",
        "tp / (tp + fp) AS precision",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each scoring run across all symbols, using quantile sketches."""
    scores = read_scores(spark, data_dir, keep=["scored_at"])
    run_scores = scores.withColumn("run_date", utc_date("scored_at"))
    return evaluation.estimate_roc_auc(run_scores, ["run_date"])
