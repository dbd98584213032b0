"""Views for the users' watch lists.

Results are computed once per symbol and then joined to the watch list entries. The join is salted
to handle skew, since one fund can appear on every list.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import FORECAST_RUN_DATE, FRESHNESS_RUN_DATE
from tickerloom.operators.features import with_signals
from tickerloom.operators.joins import salted_join_by_symbol
from tickerloom.operators.rows import drop_null_rows, filter_period, union_by_name
from tickerloom.operators.versions import with_sentiment_symbol
from tickerloom.operators.voting import WEEKLY_FORECAST_COLUMNS, weekly_forecast
from tickerloom.operators.windows import latest_rows
from tickerloom.plans.inputs import read_models, read_prices, read_voting_days
from tickerloom.schemas import DAY_KEY, SIGNALS
from tickerloom.sources.warehouse import scan_table

__all__ = [
    "watch_list_signal_screen",
    "watch_list_weekly_calls",
    "watch_list_freshness",
]


def watch_list_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close and signals for each watch list entry that has prices."""
    # The crossover signal also needs the previous row.
    last_two_rows = latest_rows(read_prices(spark, data_dir), 2)
    latest_signals = latest_rows(with_signals(last_two_rows), 1).select(
        *DAY_KEY, "close", *SIGNALS
    )
    joined = salted_join_by_symbol(
        _read_watch_list_entries(spark, data_dir), latest_signals
    )
    return joined.select("list_id", *latest_signals.columns)


def watch_list_weekly_calls(
    spark: SparkSession, data_dir: str, run_date: date = FORECAST_RUN_DATE
) -> DataFrame:
    """Return next week's forecast and its vote totals for each watch list entry that has one."""
    voting_days = read_voting_days(spark, data_dir)
    forecasts = weekly_forecast(voting_days, read_models(spark, data_dir), run_date)
    output_cols = (*WEEKLY_FORECAST_COLUMNS, "last_date", "votes", "vote_sum")
    return salted_join_by_symbol(
        _read_watch_list_entries(spark, data_dir), forecasts
    ).select("list_id", *output_cols)


def watch_list_freshness(
    spark: SparkSession, data_dir: str, run_date: date = FRESHNESS_RUN_DATE
) -> DataFrame:
    """Return the latest price and sentiment dates for each watch list entry as of ``run_date``."""
    yesterday = run_date - timedelta(days=1)
    prices = filter_period(
        scan_table(spark, data_dir, "daily_prices"), through=yesterday
    )
    sentiment = filter_period(
        scan_table(spark, data_dir, "news_sentiment"), through=run_date
    )
    date_cols = ("last_price_date", "last_sentiment_date")
    symbol_dates = union_by_name(
        [
            prices.selectExpr("symbol", "date AS last_price_date"),
            with_sentiment_symbol(sentiment).selectExpr(
                "symbol", "date AS last_sentiment_date"
            ),
        ]
    )
    latest_dates = symbol_dates.groupBy("symbol").agg(
        *(F.max(name).alias(name) for name in date_cols)
    )
    entries = salted_join_by_symbol(
        _read_watch_list_entries(spark, data_dir), latest_dates, how="left"
    )
    has_yesterday = entries.last_price_date.eqNullSafe(yesterday).alias("has_yesterday")
    return entries.select("list_id", "symbol", *date_cols, has_yesterday)


def _read_watch_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct watch list entries with a non-null symbol."""
    return drop_null_rows(
        scan_table(spark, data_dir, "watch_lists"), "symbol"
    ).distinct()
