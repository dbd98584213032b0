"""Tune each symbol's decision threshold on the holdout set and evaluate the result."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import EVAL_END, THRESHOLD, TRAIN_END
from tickerloom.functions.probabilities import predicted_direction
from tickerloom.operators.evaluation import (
    select_best_threshold,
    confusion_matrix,
    evaluate_at_threshold,
    roc_points,
    join_thresholds,
)
from tickerloom.plans.inputs import read_scores
from tickerloom.schemas import METRICS

__all__ = [
    "best_thresholds",
    "tuned_threshold_metrics",
    "tuned_confusion_matrix",
    "threshold_forward_check",
    "tuned_forward_metrics",
]


def best_thresholds(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Return the threshold that maximizes Youden's J for each symbol, with its recall and FPR."""
    tuned = _tune_thresholds(spark, data_dir, train_end, eval_end)
    return tuned.select("symbol", "threshold", "recall", "fpr", "youden_j")


def tuned_threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Compute each symbol's holdout metrics at its tuned threshold."""
    return _tune_thresholds(spark, data_dir, train_end, eval_end).select(
        "symbol", "threshold", "n", *METRICS
    )


def tuned_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Compute each symbol's holdout confusion matrix at its tuned threshold."""
    return confusion_matrix(_tune_thresholds(spark, data_dir, train_end, eval_end))


def threshold_forward_check(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Compare post-holdout accuracy at the tuned and default thresholds.

    Metrics on the tuning data are optimistically biased; only later data shows if tuning helps.
    """
    tuned = _tune_thresholds(spark, data_dir, train_end, eval_end)
    scores = join_thresholds(read_scores(spark, data_dir, after=eval_end), tuned)

    def accuracy(threshold: Column | float) -> Column:
        return F.avg(
            (predicted_direction(scores.prob_up, threshold) == scores.actual).cast(
                "int"
            )
        )

    return scores.groupBy("symbol", "threshold").agg(
        F.count("*").alias("n"),
        accuracy(scores.threshold).alias("accuracy_tuned"),
        accuracy(THRESHOLD).alias("accuracy_default"),
    )


def tuned_forward_metrics(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Compute each symbol's six post-holdout metrics at the threshold tuned on the holdout set."""
    tuned = _tune_thresholds(spark, data_dir, train_end, eval_end)
    return evaluate_at_threshold(
        read_scores(spark, data_dir, after=eval_end), tuned
    ).drop("n_up")


def _tune_thresholds(
    spark: SparkSession, data_dir: str, train_end: date, eval_end: date
) -> DataFrame:
    return select_best_threshold(
        roc_points(read_scores(spark, data_dir, train_end, eval_end))
    )
