"""Join prices, sentiment and macro series by trading day.

Macro values are aggregated to one row per date before being broadcast, so the broadcast size is
bounded by the number of dates rather than by the size of any table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import fill_zero, nan_to_null, strict_double
from tickerloom.operators.joins import asof_join
from tickerloom.operators.rows import drop_null_rows, with_constant_columns
from tickerloom.operators.versions import (
    current_prices,
    current_sentiment,
    latest_per_key,
)
from tickerloom.schemas import (
    DAY_KEY,
    MACRO_SERIES,
    MACRO_VALUES,
    PRICE_VALUES,
    SENTIMENT_VALUES,
    SERIES_KEY,
)

PANEL_COLUMNS = (*DAY_KEY, *PRICE_VALUES, *SENTIMENT_VALUES, *MACRO_VALUES)


def merge_panel(prices: DataFrame, sentiment: DataFrame, macro: DataFrame) -> DataFrame:
    """Build the panel from the three append-only stores: one row per symbol and trading day."""
    daily = join_sentiment(current_prices(prices), current_sentiment(sentiment))
    return join_macro(daily, macro).select(*PANEL_COLUMNS)


def join_sentiment(daily: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left-join the current sentiment. Both sides are already partitioned by symbol and date."""
    return daily.join(sentiment, list(DAY_KEY), "left")


def join_macro(daily: DataFrame, macro: DataFrame) -> DataFrame:
    """Left-join macro values on the exact date, without forward-filling."""
    return daily.join(
        F.broadcast(pivot_macro_series(current_macro(macro))), "date", "left"
    )


def join_macro_asof(
    daily: DataFrame, dates: DataFrame, releases: DataFrame, rank_columns: Sequence[str]
) -> DataFrame:
    """Add the ``value`` of each series' highest-ranked release available as of the row's date.

    ``dates`` has a ``date`` column that covers ``daily``; the raw store is the cheapest source.
    ``releases`` has ``indicator``, ``known_from``, ``value`` and the ``rank_columns``.
    """
    indicator = F.explode(F.lit(list(MACRO_SERIES))).alias("indicator")
    date_spine = dates.select("date").distinct().select(indicator, "date")
    macro_asof = pivot_macro_series(
        asof_join(date_spine, releases, "indicator", rank_columns)
    )
    return daily.join(F.broadcast(macro_asof), "date", "left").select(
        *daily.columns, *MACRO_VALUES
    )


def unpivot_macro(macro: DataFrame) -> DataFrame:
    """Unpivot the macro store to long format, keeping only finite values."""
    series_columns = [
        F.col(column).alias(indicator) for indicator, column in MACRO_SERIES.items()
    ]
    long_df = macro.unpivot(["row_id", "date"], series_columns, "indicator", "value")
    return drop_null_rows(
        long_df.withColumn("value", nan_to_null(strict_double(long_df.value))), "value"
    )


def current_macro(macro: DataFrame) -> DataFrame:
    """Return the latest finite value per series and date, deduplicating each series separately."""
    return latest_per_key(unpivot_macro(macro), SERIES_KEY, "row_id")


def pivot_macro_series(observations: DataFrame) -> DataFrame:
    """Pivot one row per ``indicator`` and date into one row per date with a column per series."""
    return observations.groupBy("date").agg(
        *(
            F.expr(f"max(value) FILTER (WHERE indicator = '{indicator}') AS {column}")
            for indicator, column in MACRO_SERIES.items()
        )
    )


def outer_join_days(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Full-outer-join trading days and current sentiment, flagging ``traded`` and ``has_news``."""
    trading_days = with_constant_columns(
        prices.select(*DAY_KEY).distinct(), traded=True
    )
    news_days = with_constant_columns(current_sentiment(sentiment), has_news=True)
    return trading_days.join(news_days, list(DAY_KEY), "full").fillna(
        False, ["traded", "has_news"]
    )


def roll_sentiment_forward(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Aggregate each trading day's sentiment since the previous one, weighted by news count."""
    date_desc_window = Window.partitionBy("symbol").orderBy(F.desc("date"))
    next_trading_day = F.min(F.expr("if(traded, date, null)")).over(date_desc_window)
    filter_sql = "FILTER (WHERE news_count > 0 AND sentiment_score IS NOT NULL)"
    return (
        drop_null_rows(
            outer_join_days(prices, sentiment).withColumn("date", next_trading_day),
            "date",
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if("has_news").alias("sentiment_days"),
            fill_zero(F.sum("news_count")).alias("news_count"),
            F.try_divide(
                F.expr(f"sum(sentiment_score * news_count) {filter_sql}"),
                F.expr(f"sum(news_count) {filter_sql}"),
            ).alias("sentiment_score"),
        )
    )
