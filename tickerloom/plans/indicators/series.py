"""Jobs that each compute one technical indicator for every valid bar of every symbol."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import indicators
from tickerloom.plans.inputs import read_bars

__all__ = [
    "simple_moving_average",
    "exponential_moving_average",
    "relative_strength_index",
    "macd_lines",
    "slow_stochastic",
    "average_true_range",
    "bollinger_bands",
]

CLOSE = ("close",)
HLC_COLUMNS = ("high", "low", "close")


def simple_moving_average(
    spark: SparkSession, data_dir: str, span: int = indicators.MOVING_AVERAGE_SPAN
) -> DataFrame:
    """Return each close with its simple moving average (SMA) over the last ``span`` bars."""
    return indicators.sma(read_bars(spark, data_dir, CLOSE), span)


def exponential_moving_average(
    spark: SparkSession, data_dir: str, span: int = indicators.MOVING_AVERAGE_SPAN
) -> DataFrame:
    """Return each close with its exponential moving average (EMA) over the symbol's history."""
    return indicators.ema(read_bars(spark, data_dir, CLOSE), span)


def relative_strength_index(
    spark: SparkSession, data_dir: str, span: int = indicators.RSI_SPAN
) -> DataFrame:
    """Compute the relative strength index (RSI) of the close, ranging from 0 to 100."""
    return indicators.rsi(read_bars(spark, data_dir, CLOSE), span).drop(*CLOSE)


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram of the close."""
    return indicators.macd(read_bars(spark, data_dir, CLOSE)).drop(*CLOSE)


def slow_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the %K and %D lines of the slow stochastic oscillator."""
    return indicators.stochastic(read_bars(spark, data_dir, HLC_COLUMNS)).drop(
        *HLC_COLUMNS
    )


def average_true_range(
    spark: SparkSession, data_dir: str, span: int = indicators.ATR_SPAN
) -> DataFrame:
    """Compute each bar's true range and average true range (ATR)."""
    return indicators.atr(read_bars(spark, data_dir, HLC_COLUMNS), span).drop(
        *HLC_COLUMNS
    )


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    span: int = indicators.BAND_SPAN,
    deviations: float = indicators.BAND_DEVIATIONS,
) -> DataFrame:
    """Compute the middle, upper and lower Bollinger Bands over the last ``span`` closes."""
    bars = read_bars(spark, data_dir, CLOSE)
    return indicators.bollinger_bands(bars, span, deviations).drop(*CLOSE)
