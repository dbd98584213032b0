"""Feature engineering, labels and time-based train/evaluation splits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import signals
from tickerloom.functions.numbers import fill_zero, is_finite_sql
from tickerloom.operators import windows
from tickerloom.schemas import DAY_KEY, LABEL, MODEL_INPUTS

SHORT_AVERAGE_ROWS, LONG_AVERAGE_ROWS = 7, 30
NEXT_LABEL = "next_direction"


def build_features(panel: DataFrame) -> DataFrame:
    """Build the 31 model inputs and the label for every row of the daily panel."""
    filled = panel.withColumns(
        {
            "sentiment_score": windows.forward_fill("sentiment_score"),
            "news_count": fill_zero("news_count"),
        }
    )
    return select_model_inputs(
        with_signals(with_close_features(filled)), with_label=True
    )


def build_latest_features(panel: DataFrame, n: int) -> DataFrame:
    """Build each symbol's last ``n`` rows of ``build_features`` from only the required lookback.

    The lookback is the longest moving average window plus the latest earlier row with a sentiment
    score, regardless of age. Keeping the latest rows with and without a score covers both.
    """
    flagged = panel.withColumn("has_score", F.isnotnull("sentiment_score"))
    lookback_rows = windows.latest_rows(
        flagged, n + LONG_AVERAGE_ROWS - 1, ["symbol", "has_score"]
    )
    return windows.latest_rows(build_features(lookback_rows), n)


def with_close_features(daily_df: DataFrame) -> DataFrame:
    """Add moving averages, lags, the daily change, the three-day trend and the label."""
    lagged = daily_df.withColumns(
        {
            "moving_avg_7_day": windows.moving_average("close", SHORT_AVERAGE_ROWS),
            "moving_avg_30_day": windows.moving_average("close", LONG_AVERAGE_ROWS),
            **windows.lagged_closes(),
        }
    )
    return lagged.withColumns(
        {
            "price_diff_1_day": windows.price_diff(),
            "trend_3_day": windows.trend_3_day(),
            LABEL: signals.price_direction(lagged.close, lagged.prev_close),
        }
    )


def with_signals(prices: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add the eight trading signals to rows that have a close and the twelve indicators."""
    close = prices.close
    histogram = prices.macd_histogram
    lower = prices.lower_band
    middle = prices.middle_band
    upper = prices.upper_band
    k, d = prices.stochastic_k, prices.stochastic_d
    return prices.withColumns(
        {
            "band_position": signals.band_position(
                close, lower, middle, upper, tolerance
            ),
            "band_signal": signals.band_signal(close, lower, upper, tolerance),
            "macd_signal_direction": signals.macd_signal_direction(
                histogram, tolerance
            ),
            "macd_trend": signals.macd_trend(
                prices.macd, prices.macd_signal, tolerance
            ),
            "rsi_signal": signals.rsi_signal(prices.rsi, tolerance),
            "stoch_signal": signals.stoch_signal(k, d, tolerance),
            "ma_crossover": windows.ma_crossover(tolerance),
            "relative_volatility": signals.relative_volatility(
                prices.atr, close, tolerance
            ),
        }
    )


def select_model_inputs(features: DataFrame, with_label: bool) -> DataFrame:
    """Select the key columns, the model inputs and, optionally, the label."""
    return features.select(*DAY_KEY, *MODEL_INPUTS, *([LABEL] if with_label else []))


def input_vector(input_cols: Sequence[str] = MODEL_INPUTS) -> Column:
    """Assemble the inputs into an array of doubles, replacing non-finite values with null."""
    cast_exprs = [f"double({name})" for name in input_cols]
    return F.expr(
        f"array({', '.join(f'if({is_finite_sql(x)}, {x}, null)' for x in cast_exprs)})"
    )


def explode_inputs(features: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the model inputs to long format: ``id_cols``, input index ``slot`` and ``value``."""
    return features.select(
        *id_cols, F.posexplode(input_vector()).alias("slot", "value")
    )


def input_name() -> Column:
    """Return the name of the model input at a row's ``slot`` index."""
    return F.lit(list(MODEL_INPUTS))[F.col("slot")]


def with_time_split(daily_df: DataFrame, train_end: date, eval_end: date) -> DataFrame:
    """Add ``is_training_data``: true up to ``train_end``, false up to ``eval_end``, then null."""
    is_training = F.when(daily_df.date <= train_end, True).when(
        daily_df.date <= eval_end, False
    )
    return daily_df.withColumn("is_training_data", is_training)


def with_next_day_split(features: DataFrame, train_end: date) -> DataFrame:
    """Add the next day's direction and ``is_training_data``, true if it was known by ``train_end``."""
    direction = windows.next_day_direction()
    is_training = F.isnotnull(direction) & (
        F.lead("date").over(windows.history()) <= train_end
    )
    return features.withColumns(
        {NEXT_LABEL: direction, "is_training_data": is_training}
    )


def with_class_weights(split_df: DataFrame) -> DataFrame:
    """Add ``class_weight`` to training rows to balance the two classes within each symbol."""
    training_count = F.count_if("is_training_data")
    symbol_count = training_count.over(Window.partitionBy("symbol"))
    class_count = training_count.over(Window.partitionBy("symbol", LABEL))
    weight = F.when(
        split_df.is_training_data, F.try_divide(symbol_count, 2 * class_count)
    )
    return split_df.withColumn("class_weight", weight)
