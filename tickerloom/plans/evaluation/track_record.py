"""Compare past weekly forecasts with actual price movements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.functions.signals import later_direction
from tickerloom.operators.evaluation import filter_valid_probabilities
from tickerloom.operators.rows import drop_null_rows, union_by_name
from tickerloom.operators.voting import (
    WEEKLY_PREDICTION,
    attach_forecast_week,
    get_logged_votes,
    weekly_vote,
)
from tickerloom.plans.inputs import read_prices
from tickerloom.sources.warehouse import scan_table

__all__ = ["weekly_call_track_record"]

MONDAY_TO_FRIDAY_DAYS = 4


def weekly_call_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast, actual weekly direction and hit flag for each scoring run and symbol.

    The actual direction compares the week's last close with the last close before that week.
    Forecasts are unioned with the closes and ordered by date, so one window pass finds both prices.
    """
    run_keys = ("symbol", "run_date")
    scores = filter_valid_probabilities(scan_table(spark, data_dir, "direction_scores"))
    predictions = get_logged_votes(
        scores.withColumn("run_date", utc_date("scored_at")), run_keys
    )
    votes = weekly_vote(predictions, run_keys)
    forecasts = attach_forecast_week(votes, votes.run_date).select(
        *run_keys, "start_date", "end_date", WEEKLY_PREDICTION
    )

    closes = drop_null_rows(read_prices(spark, data_dir, ["close"]), "close")
    date_window = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    last_close = F.last("close", ignorenulls=True)
    actual_direction = later_direction(
        last_close.over(date_window.rangeBetween(Window.unboundedPreceding, -1)),
        last_close.over(date_window.rangeBetween(0, MONDAY_TO_FRIDAY_DAYS)),
    )
    timeline = union_by_name(
        [closes, forecasts.withColumn("date", forecasts.start_date)]
    )
    return drop_null_rows(
        timeline.withColumn("outcome", actual_direction), "run_date"
    ).selectExpr(
        *forecasts.columns,
        "outcome AS actual_weekly_direction",
        f"outcome = {WEEKLY_PREDICTION} AS hit",
    )
