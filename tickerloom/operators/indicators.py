"""Technical indicators computed from price bars.

Every operator takes usable bars, one per symbol and day, and adds columns that are null during the
warm-up period. Fixed-length averages are window expressions. Recursive indicators share a single
grouped pass, which reuses the window partitioning.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.functions.numbers import fill_zero
from tickerloom.operators import recurrences
from tickerloom.operators.recurrences import ColumnArrays
from tickerloom.operators.rows import union_by_name
from tickerloom.operators.windows import (
    strict_moving_average,
    has_min_rows,
    history,
    trailing_window,
    expanding_window,
)
from tickerloom.schemas import BAR_VALUES, DAY_KEY, PRICE_VALUES, value_columns_ddl

# Spans in bars. These are the conventional values and match the vendor's stored indicators.
MOVING_AVERAGE_SPAN = 50
RSI_SPAN = 14
ATR_SPAN = 14
MACD_SPANS = (12, 26, 9)
STOCHASTIC_SPANS = (5, 3, 3)
BAND_SPAN, BAND_DEVIATIONS = 20, 2.0

USABLE_BAR_CONDITION = "high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"

# Intermediate averages stored with the indicators so that incremental updates can resume from them.
RECURRENCE_STATE_COLUMNS = ("ema_fast", "ema_slow", "avg_gain", "avg_loss")
HISTORY_SCHEMA = (
    "symbol string, date date, row_id bigint, bars bigint, "
    f"{value_columns_ddl((*PRICE_VALUES, *RECURRENCE_STATE_COLUMNS))}"
)


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Filter current bars to those with a non-null high, low and close."""
    return bars.where(USABLE_BAR_CONDITION)


def sma(bars: DataFrame, span: int = MOVING_AVERAGE_SPAN) -> DataFrame:
    """Add ``sma``, the mean of the last ``span`` closes."""
    return bars.withColumn("sma", strict_moving_average("close", span))


def ema(bars: DataFrame, span: int = MOVING_AVERAGE_SPAN) -> DataFrame:
    """Add ``ema``, an exponential moving average seeded with the mean of the first ``span`` closes."""
    return _apply_recurrences(bars, partial(recurrences.ema, span=span))


def rsi(bars: DataFrame, span: int = RSI_SPAN) -> DataFrame:
    """Add ``rsi``, smoothed gains as a percentage of smoothed gains and losses."""
    return _apply_recurrences(bars, partial(recurrences.rsi, span=span)).drop(
        *RECURRENCE_STATE_COLUMNS
    )


def macd(bars: DataFrame, spans: tuple[int, int, int] = MACD_SPANS) -> DataFrame:
    """Add ``macd``, ``macd_signal`` and ``macd_histogram`` for the fast, slow and signal spans."""
    return _apply_recurrences(
        bars, lambda columns: recurrences.macd(columns, *spans)
    ).drop(*RECURRENCE_STATE_COLUMNS)


def atr(bars: DataFrame, span: int = ATR_SPAN) -> DataFrame:
    """Add each bar's ``true_range`` and its smoothed average, ``atr``."""
    return _apply_recurrences(bars, partial(recurrences.atr, span=span))


def stochastic(
    bars: DataFrame, spans: tuple[int, int, int] = STOCHASTIC_SPANS
) -> DataFrame:
    """Add Lane's slow ``stochastic_k`` and ``stochastic_d``.

    Fast %K is the position of the close within the high-low range of the first span, or 50 if the
    range is zero. Slow %K averages it over the second span, and %D averages slow %K over the third.
    """
    range_span, k_span, d_span = spans
    window = trailing_window(range_span)
    lowest = F.min("low").over(window)
    highest = F.max("high").over(window)
    fast_k = F.coalesce(
        F.try_divide(100 * (bars.close - lowest), highest - lowest), F.lit(50.0)
    )
    return (
        bars.withColumn("fast_k", F.when(has_min_rows(range_span), fast_k))
        .withColumn("stochastic_k", strict_moving_average("fast_k", k_span))
        .withColumn("stochastic_d", strict_moving_average("stochastic_k", d_span))
        .drop("fast_k")
    )


def bollinger_bands(
    bars: DataFrame, span: int = BAND_SPAN, num_std: float = BAND_DEVIATIONS
) -> DataFrame:
    """Add the mean of the last ``span`` closes and bands at ``num_std`` population standard deviations."""
    middle = strict_moving_average("close", span)
    half_width = num_std * F.stddev_pop("close").over(trailing_window(span))
    return bars.withColumns(
        {
            "lower_band": middle - half_width,
            "middle_band": middle,
            "upper_band": middle + half_width,
        }
    )


def with_indicators(bars: DataFrame, resume: bool = False) -> DataFrame:
    """Add all twelve indicators and the ``RECURRENCE_STATE_COLUMNS`` with a single shuffle.

    With ``resume``, recursive indicators continue from the values already stored in the leading bars.
    """
    return _apply_recurrences(
        stochastic(bollinger_bands(sma(bars))),
        partial(recurrences.ema, span=MOVING_AVERAGE_SPAN),
        partial(recurrences.rsi, span=RSI_SPAN),
        partial(recurrences.atr, span=ATR_SPAN),
        lambda columns: recurrences.macd(columns, *MACD_SPANS),
        resume=resume,
    )


def to_price_table(indicators: DataFrame, *extra_cols: str) -> DataFrame:
    """Project the bars that have every indicator to the price table schema."""
    return indicators.where("sma IS NOT NULL").select(
        *DAY_KEY, *PRICE_VALUES, *extra_cols
    )


def refresh_history(days: DataFrame) -> DataFrame:
    """Incrementally compute ``HISTORY_SCHEMA`` rows from current bars, with new ones flagged ``arrived``.

    Every row from a symbol's first new bar onward is flagged ``affected`` and recomputed, resuming
    from the previous row's stored state. ``days`` therefore does not need the full history:
    ``MOVING_AVERAGE_SPAN - 1`` usable bars before the first new bar are enough. An unusable new bar
    is returned without indicators so that it can overwrite the bar it corrects.
    """
    bar_cols = (*DAY_KEY, "row_id", *BAR_VALUES)
    state_cols = ("bars", "ema", "macd_signal", "atr", *RECURRENCE_STATE_COLUMNS)
    stored_cols = [name for name in state_cols if name in days.columns]
    is_affected = (
        F.bool_or("arrived").over(expanding_window()) if stored_cols else F.lit(True)
    )
    flagged = days.withColumn("affected", is_affected).selectExpr(
        *bar_cols,
        "affected",
        *(f"if(affected, null, {name}) AS {name}" for name in stored_cols),
    )
    row_offset = (
        fill_zero(F.first("bars").over(expanding_window()) - 1) if stored_cols else 0
    )
    numbered = filter_usable_bars(flagged).withColumn(
        "bars", F.row_number().over(history()) + row_offset
    )
    unusable_bars = days.where(f"arrived AND NOT ({USABLE_BAR_CONDITION})").selectExpr(
        *bar_cols, "true AS affected"
    )
    return union_by_name([with_indicators(numbered, resume=True), unusable_bars])


def _apply_recurrences(
    bars: DataFrame,
    *steps: Callable[[ColumnArrays], ColumnArrays],
    resume: bool = False,
) -> DataFrame:
    """Run recurrences over each symbol's bars, adding or replacing the columns they return."""
    empty_inputs = dict.fromkeys(("high", "low", "close"), np.empty(0))
    output_cols = [name for step in steps for name in step(empty_inputs)]
    passthrough_df = bars.drop(*output_cols)
    source_df = bars if resume else passthrough_df
    passthrough_cols = passthrough_df.columns
    input_cols = [
        name
        for name in source_df.columns
        if name in empty_inputs or name in output_cols
    ]

    def process_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        columns = {name: group[name].to_numpy() for name in input_cols}
        result = {name: group[name] for name in passthrough_cols}
        for step in steps:
            for name, values in step(columns).items():
                result[name] = pa.array(values, from_pandas=True)
        return pa.table(result)

    schema = StructType(
        [
            *passthrough_df.schema,
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )
    return source_df.groupBy("symbol").applyInArrow(process_group, schema)
