"""Build the daily panel, plus alternative joins for the sentiment and macro values it omits."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import utc_date
from tickerloom.operators.panel import (
    join_macro_asof,
    unpivot_macro,
    merge_panel,
    roll_sentiment_forward,
)
from tickerloom.operators.rows import drop_null_rows, filter_symbols
from tickerloom.plans.inputs import read_prices
from tickerloom.schemas import DAY_KEY
from tickerloom.sources.macro_feed import decode_series, parse_macro_payload
from tickerloom.sources.warehouse import Warehouse, scan_table

__all__ = [
    "merge_market_panel",
    "sentiment_to_next_bar",
    "macro_asof_join",
    "macro_point_in_time",
]


def merge_market_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the panel: prices joined with same-day sentiment and macro values."""
    return Warehouse(spark, out_dir).table("panel").replace(read_panel(spark, data_dir))


def read_panel(
    spark: SparkSession, data_dir: str, symbols: Collection[str] | None = None
) -> DataFrame:
    """Build the panel from the three source tables, optionally filtered to ``symbols``."""
    return merge_panel(
        filter_symbols(scan_table(spark, data_dir, "daily_prices"), symbols),
        scan_table(spark, data_dir, "news_sentiment"),
        scan_table(spark, data_dir, "macro_indicators"),
    )


def sentiment_to_next_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment per trading day, rolling weekends, holidays and missing days forward."""
    prices = scan_table(spark, data_dir, "daily_prices")
    return roll_sentiment_forward(prices, scan_table(spark, data_dir, "news_sentiment"))


def macro_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each daily close to every stored macro series, with no lookback limit."""
    return with_latest_macro(read_prices(spark, data_dir, ["close"]), data_dir)


def with_latest_macro(trading_days: DataFrame, data_dir: str) -> DataFrame:
    """Add the latest stored value of each macro series dated on or before each trading day."""
    spark = trading_days.sparkSession
    macro = unpivot_macro(scan_table(spark, data_dir, "macro_indicators"))
    releases = macro.withColumn("known_from", macro.date).withColumnRenamed(
        "date", "observed"
    )
    prices = scan_table(spark, data_dir, "daily_prices")
    return join_macro_asof(trading_days, prices, releases, ["observed", "row_id"])


def macro_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trading day to the macro values that had been fetched by that date.

    Releases lag by a month or two and are revised later, so backtests need this point-in-time join
    to avoid look-ahead bias.
    """
    observations = parse_macro_payload(
        decode_series(scan_table(spark, data_dir, "macro_payloads"))
    )
    releases = (
        drop_null_rows(observations, "value")
        .withColumn("known_from", utc_date("fetched_at"))
        .withColumnRenamed("date", "observed")
    )
    prices = scan_table(spark, data_dir, "daily_prices")
    trading_days = prices.select(*DAY_KEY).distinct()
    return join_macro_asof(
        trading_days, prices, releases, ["observed", "fetch_id", "priority"]
    )
