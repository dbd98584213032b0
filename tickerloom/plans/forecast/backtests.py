"""Point-in-time backtests using the model version active on each date, never a later one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.defaults import VOTING_DAYS
from tickerloom.functions.dates import week_start
from tickerloom.functions.signals import later_direction
from tickerloom.operators.evaluation import evaluate_models
from tickerloom.operators.features import input_vector
from tickerloom.operators.ranking import single_slice
from tickerloom.operators.scoring import PREDICTION, predict_asof, predict_runs
from tickerloom.operators.voting import (
    WEEKLY_PREDICTION,
    attach_forecast_week,
    weekly_vote,
)
from tickerloom.operators.windows import (
    history,
    trailing_window,
    next_week_close,
    expanding_window,
)
from tickerloom.plans.inputs import read_features
from tickerloom.schemas import DAY_KEY, LABEL
from tickerloom.sources.warehouse import scan_table

__all__ = [
    "score_price_history",
    "model_version_scorecard",
    "weekly_call_backtest",
    "weekly_strategy_returns",
]


def score_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trading day with the model version that was active on that date."""
    return _replay_predictions(spark, data_dir).select(
        *DAY_KEY, "version_id", "prob_up", PREDICTION, LABEL
    )


def model_version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each model version over the period in which it was active."""
    scored = _replay_predictions(spark, data_dir).withColumnRenamed(LABEL, "actual")
    return evaluate_models(scored, ["symbol", "version_id"], slicer=single_slice)


def weekly_call_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast each past Sunday's run would have published and whether it was correct.

    Once a symbol has a model, it is included after every week in which it traded. Its last seven
    trading days are scored by the highest version trained by ``run_date``. The actual direction
    compares the following week's last close (``end_close``) with the last close known at run time
    (``base_close``).
    """
    next_row_in_same_week = week_start(F.lead("date").over(history())).eqNullSafe(
        week_start("date")
    )
    runs = read_features(spark, data_dir).select(
        "symbol",
        F.date_add(week_start("date"), 6).alias("run_date"),
        F.collect_list(input_vector()).over(trailing_window(VOTING_DAYS)).alias("days"),
        F.last("close", ignorenulls=True).over(expanding_window()).alias("base_close"),
        next_week_close().alias("end_close"),
        (~next_row_in_same_week).alias("ends_week"),
    )
    model_versions = scan_table(spark, data_dir, "direction_models")
    predictions = predict_runs(
        runs.filter("ends_week").withColumn("date", runs.run_date), model_versions
    )
    votes = weekly_vote(
        predictions, ["symbol", "run_date", "version_id", "base_close", "end_close"]
    )
    actual_direction = later_direction(votes.base_close, votes.end_close)
    return attach_forecast_week(votes, votes.run_date).select(
        "symbol",
        "run_date",
        "start_date",
        "end_date",
        "version_id",
        WEEKLY_PREDICTION,
        "base_close",
        "end_close",
        actual_direction.alias("actual_weekly_direction"),
        (actual_direction == votes[WEEKLY_PREDICTION]).alias("hit"),
    )


def weekly_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the returns from trading all past forecasts with holding the same symbols.

    Positions are equally weighted and use stored prices, with no transaction costs or split
    adjustment. Equity starts at 1 and is floored at 0. The unpartitioned compounding window
    processes only one row per week.
    """
    positions = weekly_call_backtest(spark, data_dir).filter(
        "base_close > 0 AND end_close > 0"
    )
    price_return = positions.end_close / positions.base_close - 1
    signal = positions[WEEKLY_PREDICTION]
    weekly_returns = positions.groupBy("run_date").agg(
        F.count_if(signal == 1).alias("n_long"),
        F.count_if(signal == -1).alias("n_short"),
        F.avg(positions.hit.cast("int")).alias("hit_rate"),
        F.avg(price_return * signal).alias("strategy_return"),
        F.avg(price_return).alias("market_return"),
    )
    cumulative_window = Window.orderBy("run_date")
    equity_cols = {
        f"{name}_equity": F.product(F.expr(f"greatest(0, 1 + {name}_return)")).over(
            cumulative_window
        )
        for name in ("strategy", "market")
    }
    peak = F.greatest(F.max("strategy_equity").over(cumulative_window), F.lit(1.0))
    return weekly_returns.withColumns(equity_cols).withColumn(
        "drawdown", 1 - F.col("strategy_equity") / peak
    )


def _replay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model_versions = scan_table(spark, data_dir, "direction_models")
    return predict_asof(read_features(spark, data_dir), model_versions)
