"""Aggregate daily predictions into a forecast for the following week.

The forecast is a majority vote over the latest *observed* trading days (the voting days). It
extrapolates the recent direction and does not predict individual future days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.defaults import VOTING_DAYS
from tickerloom.functions.dates import next_week_bounds
from tickerloom.functions.probabilities import direction_label, predicted_direction
from tickerloom.operators.features import select_model_inputs
from tickerloom.operators.scoring import PREDICTION, PROBABILITIES, predict_direction
from tickerloom.operators.versions import latest_per_key
from tickerloom.operators.windows import latest_rows
from tickerloom.schemas import DAY_KEY

WEEKLY_PREDICTION = "predicted_weekly_direction"
WEEKLY_FORECAST_COLUMNS = (
    "symbol",
    WEEKLY_PREDICTION,
    "direction_label",
    "start_date",
    "end_date",
)


def predict_days(features: DataFrame, models: DataFrame) -> DataFrame:
    """Return daily predictions in the output table schema. The label is dropped before scoring."""
    predictions = predict_direction(
        select_model_inputs(features, with_label=False), models
    )
    return predictions.select(
        *DAY_KEY, PREDICTION, "prob_up", "predicted_prob", PROBABILITIES
    )


def get_logged_votes(
    probabilities: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return each group's voting days from a score log, predicting from each day's latest score."""
    scores = probabilities.select(*keys, "date", "score_id", "prob_up")
    latest = latest_rows(
        latest_per_key(scores, [*keys, "date"], "score_id"), VOTING_DAYS, keys
    )
    return latest.withColumn(PREDICTION, predicted_direction(latest.prob_up))


def majority_vote(vote_sum: Column) -> Column:
    """Return 1 if up votes outnumber down votes, otherwise -1. Ties resolve to down."""
    return F.when(vote_sum > 0, 1).otherwise(-1)


def weekly_vote(
    predictions: DataFrame, keys: Sequence[str] = ("symbol",), *extra_aggs: Column
) -> DataFrame:
    """Compute each group's vote totals and weekly prediction, plus any ``extra_aggs``."""
    vote_totals = predictions.groupBy(*keys).agg(
        F.expr("max(date) AS last_date"),
        F.expr("count(*) AS votes"),
        F.expr(f"sum({PREDICTION}) AS vote_sum"),
        majority_vote(F.sum(PREDICTION)).alias(WEEKLY_PREDICTION),
        *extra_aggs,
    )
    return vote_totals.withColumn(
        "direction_label", direction_label(vote_totals[WEEKLY_PREDICTION])
    )


def attach_forecast_week(votes: DataFrame, run_date: Column | date) -> DataFrame:
    """Add ``start_date`` and ``end_date``: Monday and Friday of the week after ``run_date``."""
    monday, friday = next_week_bounds(F.lit(run_date))
    return votes.withColumns({"start_date": monday, "end_date": friday})


def weekly_forecast(
    voting_days: DataFrame, models: DataFrame, run_date: date
) -> DataFrame:
    """Forecast next week's direction for each symbol with a model, from its voting-day features."""
    return attach_forecast_week(
        weekly_vote(predict_days(voting_days, models)), run_date
    )
