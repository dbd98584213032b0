"""Generate daily predictions and weekly forecasts from stored models, without retraining."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import (
    EVAL_END,
    FORECAST_RUN_DATE,
    LANDING_RUN_DATE,
    THRESHOLD,
    TRAIN_END,
    VOTING_DAYS,
)
from tickerloom.functions.dates import utc_midnight
from tickerloom.operators.evaluation import select_best_threshold, roc_points
from tickerloom.operators.ranking import single_slice
from tickerloom.operators.rows import filter_fetch_dates
from tickerloom.operators.scoring import (
    PREDICTION,
    PROBABILITIES,
    explain_predictions,
    predict_direction,
)
from tickerloom.operators.voting import (
    WEEKLY_PREDICTION,
    WEEKLY_FORECAST_COLUMNS,
    attach_forecast_week,
    majority_vote,
    predict_days,
    weekly_forecast,
    weekly_vote,
)
from tickerloom.operators.windows import history, latest_rows
from tickerloom.plans.ingest.prices import merge_prices
from tickerloom.plans.ingest.sentiment import merge_sentiment
from tickerloom.plans.inputs import read_features, read_models, read_voting_days
from tickerloom.plans.models.training import score_period
from tickerloom.session import checkpoint_to_shared_dir, run_in_parallel
from tickerloom.sources.quarantine import screened_prices, screened_sentiment
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse, scan_payloads

__all__ = [
    "predict_latest_week",
    "combine_weekly_calls",
    "tuned_weekly_calls",
    "explain_weekly_calls",
    "landing_to_weekly_calls",
]

# Target table -> (landing table, payload validation context manager, merge function).
STORE_MERGE_SPECS = {
    "daily_prices": ("price_payloads", screened_prices, merge_prices),
    "news_sentiment": ("sentiment_payloads", screened_sentiment, merge_sentiment),
}


def predict_latest_week(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return predictions for each symbol's last seven trading days."""
    predictions = predict_days(
        read_voting_days(spark, data_dir), read_models(spark, data_dir)
    )
    return (
        Warehouse(spark, out_dir)
        .table("predictions")
        .replace(predictions)
        .drop(PROBABILITIES)
    )


def combine_weekly_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FORECAST_RUN_DATE,
) -> DataFrame:
    """Write each symbol's vote, then publish and return forecasts for the week after the run."""
    warehouse = Warehouse(spark, out_dir)
    predictions = predict_days(
        read_voting_days(spark, data_dir), read_models(spark, data_dir)
    )
    votes = warehouse.table("weekly_votes").replace(weekly_vote(predictions))
    forecasts = attach_forecast_week(votes, run_date).select(*WEEKLY_FORECAST_COLUMNS)
    return warehouse.table("weekly_calls").replace(forecasts)


def tuned_weekly_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FORECAST_RUN_DATE,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Publish and return forecasts whose daily predictions use each model's tuned ``threshold``.

    The threshold maximizes Youden's J on the model's holdout set. It falls back to the default if
    the holdout set does not contain both classes.
    """
    models = read_models(spark, data_dir)
    features = read_features(spark, data_dir)
    is_latest = F.isnull(F.lead("date", VOTING_DAYS).over(history()))
    is_needed = is_latest | ((features.date > train_end) & (features.date <= eval_end))
    scoring_rows = checkpoint_to_shared_dir(
        features.withColumn("needed", is_needed).filter("needed")
    )

    holdout = score_period(scoring_rows, models, train_end, eval_end)
    tuned = select_best_threshold(roc_points(holdout, slicer=single_slice))
    thresholds = tuned.select("symbol", "threshold")
    tuned_models = models.join(thresholds, "symbol", "left").fillna(
        {"threshold": THRESHOLD}
    )
    predictions = predict_direction(
        latest_rows(scoring_rows, VOTING_DAYS), tuned_models, F.col("threshold")
    )
    votes = weekly_vote(predictions, ["symbol", "threshold"])
    forecasts = attach_forecast_week(votes, run_date).select(
        *WEEKLY_FORECAST_COLUMNS, "threshold"
    )
    return Warehouse(spark, out_dir).table("tuned_calls").replace(forecasts)


def explain_weekly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to next week's forecast, and the forecast without it.

    ``contribution`` is the feature's mean log-odds term over the voting days; positive values
    favour a rise. A symbol's contributions, including the intercept, sum to its mean log-odds.
    """
    contributions = explain_predictions(
        read_voting_days(spark, data_dir), read_models(spark, data_dir)
    )
    return contributions.groupBy("symbol", "feature", "version_id").agg(
        majority_vote(F.sum(PREDICTION)).alias(WEEKLY_PREDICTION),
        F.avg("part").alias("contribution"),
        majority_vote(F.expr("sum(if(other_parts >= 0, 1, -1))")).alias(
            "direction_without"
        ),
    )


def landing_to_weekly_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge landed prices and sentiment into their tables, then publish and return the forecasts.

    The merge is idempotent, so an interrupted run can safely be restarted. If ``run_date`` is set,
    data fetched or loaded after that UTC date is ignored. If the tables already contain later
    loads, the run is replayed on temporary copies and leaves the originals unchanged.
    """
    warehouse = Warehouse(spark, out_dir)
    copy_tasks = (
        partial(warehouse.working_copy, name, data_dir) for name in STORE_MERGE_SPECS
    )
    working_copies = run_in_parallel(spark, *copy_tasks)
    target_warehouse = (
        warehouse
        if run_date is None
        else _warehouse_as_of(warehouse, working_copies, run_date)
    )

    def merge_payloads(name: str) -> None:
        landing_table, validate, merge = STORE_MERGE_SPECS[name]
        payloads = filter_fetch_dates(
            scan_payloads(spark, data_dir, landing_table), None, run_date
        )
        with validate(payloads, warehouse) as decoded:
            merge(decoded, target_warehouse.store(name))

    run_in_parallel(
        spark, *(partial(merge_payloads, name) for name in STORE_MERGE_SPECS)
    )
    voting_days = read_voting_days(spark, target_warehouse.root)
    forecasts = weekly_forecast(
        voting_days, read_models(spark, data_dir), run_date or LANDING_RUN_DATE
    )
    return warehouse.table("weekly_calls").replace(
        forecasts.select(*WEEKLY_FORECAST_COLUMNS, "last_date")
    )


def _warehouse_as_of(
    warehouse: Warehouse, tables: Sequence[Table], run_date: date
) -> Warehouse:
    """Return a temporary snapshot as of ``run_date``, or ``warehouse`` if it has no later loads."""
    loaded_after_run = F.col("loaded_at") >= utc_midnight(run_date + timedelta(days=1))
    if all(table.read().filter(loaded_after_run).isEmpty() for table in tables):
        return warehouse
    snapshot = Warehouse(warehouse.spark)
    for name, table in zip(STORE_MERGE_SPECS, tables, strict=True):
        snapshot.store(name).replace(table.read().filter(~loaded_after_run))
    return snapshot
