"""Deduplicate append-only tables to the latest record per key.

These operators use aggregations instead of ranking windows, so map-side partial aggregation
reduces even a heavily duplicated key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import safe_number
from tickerloom.functions.symbols import ticker_to_symbol
from tickerloom.operators.rows import drop_null_rows, nullify_non_finite
from tickerloom.schemas import BAR_VALUES, DAY_KEY, PRICE_VALUES


def latest_per_key(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each key, preserving null values."""
    return _select_row_per_key(df, keys, version_cols, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the row with the lowest ``version_cols`` for each key, preserving null values."""
    return _select_row_per_key(df, keys, version_cols, "min_by")


def current_prices(
    prices: DataFrame, value_cols: Sequence[str] = PRICE_VALUES
) -> DataFrame:
    """Return the latest ``row_id`` and ``value_cols`` per symbol and date, each finite or null."""
    projected = prices.select(*DAY_KEY, "row_id", *value_cols)
    return latest_per_key(nullify_non_finite(projected), DAY_KEY, "row_id")


def current_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and date, including its ``row_id``."""
    return current_prices(bars, BAR_VALUES)


def with_sentiment_symbol(sentiment: DataFrame) -> DataFrame:
    """Drop rows with a null date, map ``ticker`` to ``symbol`` and parse the score as a number."""
    return drop_null_rows(sentiment, "date").withColumns(
        {
            "symbol": ticker_to_symbol("ticker"),
            "sentiment_score": safe_number(F.col("sentiment_score")),
        }
    )


def current_sentiment(sentiment: DataFrame) -> DataFrame:
    """Return the latest ``sentiment_score`` and ``news_count`` per symbol and date."""
    normalized = with_sentiment_symbol(sentiment).select(
        *DAY_KEY, "row_id", "sentiment_score", "news_count"
    )
    return latest_per_key(normalized, DAY_KEY, "row_id").drop("row_id")


def current_models(models: DataFrame) -> DataFrame:
    """Return the model with the highest ``version_id`` for each symbol."""
    versions = models.select("symbol", "version_id", "intercept", "terms")
    return latest_per_key(versions, ["symbol"], "version_id")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregate each column separately: a struct would prevent hash aggregation and column pruning.
    order = (
        version_cols[0]
        if len(version_cols) == 1
        else f"struct({', '.join(version_cols)})"
    )
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.expr(f"{agg_func}({name}, {order}) AS {name}") for name in value_cols)
    )
