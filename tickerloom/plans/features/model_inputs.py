"""Build and profile the feature table and its labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import EVAL_END, TRAIN_END
from tickerloom.functions.reshaping import stack_columns
from tickerloom.functions.signals import later_direction
from tickerloom.operators import windows
from tickerloom.operators.features import (
    with_class_weights,
    input_name,
    explode_inputs,
    with_time_split,
    with_close_features,
)
from tickerloom.operators.ranking import compute_roc_aucs, quantile_slices
from tickerloom.operators.rows import filter_period
from tickerloom.plans.inputs import read_features, read_prices
from tickerloom.schemas import DAY_KEY, LABEL
from tickerloom.sources.warehouse import Warehouse

__all__ = [
    "build_model_features",
    "forward_direction_labels",
    "split_class_weights",
    "model_training_set",
    "feature_period_stats",
    "label_leak_audit",
]


def build_model_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the feature table: 31 features and the same-day direction label."""
    return (
        Warehouse(spark, out_dir)
        .table("features")
        .replace(read_features(spark, data_dir))
    )


def forward_direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily close with the direction to the next close and to next week's last close."""
    closes = read_prices(spark, data_dir, ["close"]).withColumns(
        {
            "next_close": windows.next_close(),
            "next_week_close": windows.next_week_close(),
        }
    )
    return closes.select(
        *DAY_KEY,
        "close",
        "next_close",
        later_direction(closes.close, closes.next_close).alias("next_day_direction"),
        "next_week_close",
        later_direction(closes.close, closes.next_week_close).alias(
            "next_week_direction"
        ),
    )


def split_class_weights(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Return labelled training and holdout rows, with class weights for the training rows."""
    closes = filter_period(read_prices(spark, data_dir, ["close"]), through=eval_end)
    labelled = with_close_features(closes).select(*DAY_KEY, LABEL)
    return with_class_weights(with_time_split(labelled, train_end, eval_end))


def model_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Write and return features, label, split flag and class weight for external training."""
    split = with_time_split(
        read_features(spark, data_dir, through=eval_end), train_end, eval_end
    )
    return (
        Warehouse(spark, out_dir)
        .table("training_set")
        .replace(with_class_weights(split))
    )


def feature_period_stats(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Profile every feature per symbol over the training, holdout and post-holdout periods."""
    is_training = F.col("is_training_data")
    period = (
        F.when(is_training, "train").when(~is_training, "holdout").otherwise("later")
    )
    split = with_time_split(read_features(spark, data_dir), train_end, eval_end)
    statistics = {
        "n": "count(value)",
        "n_null": "count_if(value IS NULL)",
        "mean": "avg(value)",
        "stddev": "stddev_pop(value)",
        "minimum": "min(value)",
        "maximum": "max(value)",
    }
    return (
        explode_inputs(split, "symbol", "is_training_data")
        .groupBy("symbol", "is_training_data", "slot")
        .agg(
            *(
                F.expr(f"{statistic} AS {name}")
                for name, statistic in statistics.items()
            )
        )
        .select(
            "symbol", period.alias("period"), input_name().alias("feature"), *statistics
        )
    )


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage using each feature's ROC AUC on same-day and next-day direction.

    The same-day label is the sign of the ``price_diff_1_day`` feature, so that pair has an AUC of
    1. High same-day accuracy is therefore no evidence of forecasting ability.
    """
    targets = ("same_day", "next_day")
    labelled = read_features(spark, data_dir).withColumns(
        {"same_day": F.col(LABEL), "next_day": windows.next_day_direction()}
    )
    count_cols = {target: (f"{target}_ups", f"{target}_downs") for target in targets}
    count_aggs = (
        F.expr(f"count(value) FILTER (WHERE {target} = {direction}) AS {name}")
        for target in targets
        for direction, name in zip((1, -1), count_cols[target], strict=True)
    )
    value_counts = (
        explode_inputs(labelled, *targets).groupBy("slot", "value").agg(*count_aggs)
    )
    aucs = compute_roc_aucs(
        value_counts, ["slot"], "value", quantile_slices, count_cols
    )
    stack_exprs = {
        target: (f"{ups} + {downs}", target)
        for target, (ups, downs) in count_cols.items()
    }
    return aucs.select(
        input_name().alias("feature"),
        stack_columns(stack_exprs, "target", "n", "roc_auc"),
    )
