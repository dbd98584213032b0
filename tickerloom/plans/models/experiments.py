"""Experiments that refit models to compare periods, penalties and feature sets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.defaults import (
    EVAL_END,
    FOLD_THRESHOLD,
    PENALTY,
    TRAIN_END,
    WEEKLY_FOLDS,
    Fold,
)
from tickerloom.operators.evaluation import evaluate_models
from tickerloom.operators.features import NEXT_LABEL, with_next_day_split
from tickerloom.operators.pooled import train_pooled_models
from tickerloom.operators.ranking import single_slice
from tickerloom.operators.rows import drop_null_rows
from tickerloom.operators.scoring import predict_direction
from tickerloom.operators.training import compare_penalties, score_folds
from tickerloom.plans.features.panel import with_latest_macro
from tickerloom.plans.inputs import read_features
from tickerloom.schemas import MACRO_VALUES, MODEL_INPUTS, SENTIMENT_VALUES
from tickerloom.sources.warehouse import Warehouse

__all__ = ["walk_forward_refit", "penalty_search", "feed_ablation"]

PENALTIES = (0.001, 0.01, 0.1, 1.0)
ALL_INPUTS = (*MODEL_INPUTS, *MACRO_VALUES)
INPUT_SETS = {
    "prices": tuple(name for name in MODEL_INPUTS if name not in SENTIMENT_VALUES),
    "sentiment": MODEL_INPUTS,
    "macro": ALL_INPUTS,
}


def walk_forward_refit(
    spark: SparkSession,
    data_dir: str,
    folds: Sequence[Fold] = WEEKLY_FOLDS,
    threshold: float = FOLD_THRESHOLD,
    penalty: float = PENALTY,
) -> DataFrame:
    """Refit a model for each symbol and fold and return its accuracy and ROC AUC."""
    features = read_features(
        spark, data_dir, through=max(fold.test_end for fold in folds)
    )
    group_keys = ("symbol", "train_end", "test_end", "n_train")
    # A symbol has at most one row per day and fold, so one shuffle is enough for the evaluation.
    scored = score_folds(features, folds, penalty).repartition("symbol")
    metrics = evaluate_models(scored, group_keys, threshold, single_slice)
    return metrics.selectExpr(*group_keys, "n AS n_test", "accuracy", "roc_auc")


def penalty_search(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = PENALTIES,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Return log losses per symbol and penalty, flagging each symbol's lowest holdout loss."""
    features = read_features(spark, data_dir, through=eval_end)
    rank_window = Window.partitionBy("symbol").orderBy(
        "holdout_log_loss", F.desc("penalty")
    )
    losses = compare_penalties(features, penalties, train_end, eval_end)
    return losses.withColumn("is_best", F.row_number().over(rank_window) == 1)


def feed_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
) -> DataFrame:
    """Evaluate pooled next-day models on price features, then adding sentiment, then macro."""
    split = with_next_day_split(read_features(spark, data_dir), train_end)
    labelled = with_latest_macro(drop_null_rows(split, NEXT_LABEL), data_dir)
    features = Warehouse(spark, out_dir).table("ablation_features").replace(labelled)
    models = train_pooled_models(
        features.filter("is_training_data"), NEXT_LABEL, INPUT_SETS
    )

    # There is one model per input set, so only three rows are broadcast.
    input_set_col = F.explode(F.lit(list(INPUT_SETS)))
    test_df = features.filter("NOT is_training_data").withColumn(
        "input_set", input_set_col
    )
    scored = predict_direction(
        test_df, F.broadcast(models), key="input_set", inputs=ALL_INPUTS
    )
    metrics = evaluate_models(
        scored.withColumnRenamed(NEXT_LABEL, "actual"), ["input_set"]
    )
    return models.join(metrics, "input_set", "left").selectExpr(
        "input_set",
        "n_train",
        "nvl(n, 0) AS n_test",
        "train_log_loss",
        "roc_auc AS test_roc_auc",
    )
