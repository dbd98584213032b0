"""Measure and correct the calibration of logged probabilities against observed up rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import EVAL_END, TRAIN_END
from tickerloom.operators import calibration
from tickerloom.plans.inputs import read_scores
from tickerloom.schemas import DAY_KEY
from tickerloom.sources.warehouse import Warehouse

__all__ = ["calibration_curve", "recalibrate_probabilities", "approx_score_deciles"]

# The relative rank error of each approximate decile is at most 1 / DECILE_ACCURACY.
DECILE_ACCURACY = 500


def calibration_curve(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
    bins: int = 10,
) -> DataFrame:
    """Compute each symbol's holdout calibration curve, binned by probability quantile."""
    return calibration.calibration_curve(
        read_scores(spark, data_dir, train_end, eval_end), bins
    )


def recalibrate_probabilities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Fit and save an isotonic calibration on each symbol's holdout, then apply it to all scores."""
    fitted = calibration.fit_calibration(
        read_scores(spark, data_dir, train_end, eval_end)
    )
    calibration_maps = (
        Warehouse(spark, out_dir).table("calibration_maps").replace(fitted)
    )
    return calibration.apply_calibration(
        read_scores(spark, data_dir, keep=DAY_KEY), calibration_maps
    )


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each symbol's nine probability deciles over the full score log."""
    deciles = F.percentile_approx(
        "prob_up", [k / 10 for k in range(1, 10)], DECILE_ACCURACY
    )
    return (
        read_scores(spark, data_dir)
        .groupBy("symbol")
        .agg(F.count("*").alias("n"), deciles.alias("edges"))
        .selectExpr("symbol", "n", "posexplode(edges) AS (position, edge)")
        .selectExpr("symbol", "position + 1 AS decile", "n", "edge")
    )
