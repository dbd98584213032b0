"""Readers for the cleaned store views that most jobs use as input."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import VOTING_DAYS
from tickerloom.operators.evaluation import select_labelled_scores
from tickerloom.operators.features import build_features, build_latest_features
from tickerloom.operators.indicators import filter_usable_bars
from tickerloom.operators.panel import join_sentiment
from tickerloom.operators.rows import filter_period
from tickerloom.operators.versions import (
    current_bars,
    current_models,
    current_prices,
    current_sentiment,
)
from tickerloom.schemas import BAR_VALUES, DAY_KEY, PRICE_VALUES
from tickerloom.sources.warehouse import scan_table


def read_prices(
    spark: SparkSession, data_dir: str, value_columns: Sequence[str] = PRICE_VALUES
) -> DataFrame:
    """Read the current ``value_columns`` for each symbol and day from the price store."""
    return current_prices(
        scan_table(spark, data_dir, "daily_prices"), value_columns
    ).drop("row_id")


def read_bars(
    spark: SparkSession, data_dir: str, value_columns: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Read ``value_columns`` for each current bar that is usable for computing indicators."""
    bars = filter_usable_bars(current_bars(scan_table(spark, data_dir, "price_bars")))
    return bars.select(*DAY_KEY, *value_columns)


def read_features(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Return the features and label for each symbol and trading day, partitioned by symbol.

    Features have no lookahead, so days after ``through`` can be pruned from the scans.
    """
    return build_features(
        filter_period(_read_prices_with_sentiment(spark, data_dir), through=through)
    )


def read_voting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature rows, used for the vote on each symbol's next-week direction."""
    return build_latest_features(
        _read_prices_with_sentiment(spark, data_dir), VOTING_DAYS
    )


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest stored model for each symbol."""
    return current_models(scan_table(spark, data_dir, "direction_models"))


def read_scores(
    spark: SparkSession,
    data_dir: str,
    after: date | None = None,
    through: date | None = None,
    keep: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Read the usable logged scores with ``after < date <= through``, deduplicated."""
    score_log = scan_table(spark, data_dir, "direction_scores")
    return select_labelled_scores(
        filter_period(score_log, after, through), *keep
    ).distinct()


def _read_prices_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    sentiment = current_sentiment(scan_table(spark, data_dir, "news_sentiment"))
    return join_sentiment(read_prices(spark, data_dir), sentiment)
