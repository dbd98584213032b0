"""Trading signals and direction labels.

A signal is 1, -1 or 0, and comparisons with null are treated as false. Values that differ by less
than ``tolerance`` are treated as equal, which prevents floating-point noise in computed indicators
from triggering a signal on a flat price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional overbought and oversold levels for the RSI and stochastic oscillators.
RSI_OVERBOUGHT, RSI_OVERSOLD = 70, 30
STOCHASTIC_OVERBOUGHT = 80
STOCHASTIC_OVERSOLD = 20


def band_position(
    close: Column, lower: Column, middle: Column, upper: Column, tolerance: float = 0.0
) -> Column:
    """Return the close's offset from the middle band in band widths, or null for zero width."""
    return F.try_divide(close - middle, _snap_to_zero(upper - lower, tolerance))


def band_signal(
    close: Column, lower: Column, upper: Column, tolerance: float = 0.0
) -> Column:
    """Return 1 if the close is above the upper band, -1 if below the lower band, else 0."""
    return _signal(_exceeds(close, upper, tolerance), _exceeds(lower, close, tolerance))


def macd_signal_direction(histogram: Column, tolerance: float = 0.0) -> Column:
    """Return the sign of the MACD histogram as a double, never -0.0. Nulls are preserved."""
    return F.signum(_snap_to_zero(histogram, tolerance)) + 0.0


def macd_trend(macd: Column, signal: Column, tolerance: float = 0.0) -> Column:
    """Return 1 if both MACD lines are positive, -1 if both are negative, else 0."""
    return _dual_threshold_signal(macd, signal, 0, 0, tolerance)


def rsi_signal(rsi: Column, tolerance: float = 0.0) -> Column:
    """Return 1 if RSI is overbought, -1 if oversold, else 0."""
    return _signal(
        _exceeds(rsi, RSI_OVERBOUGHT, tolerance), _exceeds(RSI_OVERSOLD, rsi, tolerance)
    )


def stoch_signal(k: Column, d: Column, tolerance: float = 0.0) -> Column:
    """Return 1 if both stochastic lines are overbought, -1 if both are oversold, else 0."""
    return _dual_threshold_signal(
        k, d, STOCHASTIC_OVERBOUGHT, STOCHASTIC_OVERSOLD, tolerance
    )


def crossover(gap: Column, previous_gap: Column, tolerance: float = 0.0) -> Column:
    """Return 1 if the gap between two lines turns positive, -1 if it turns negative, else 0."""
    return _signal(
        _exceeds(gap, 0, tolerance) & ~_exceeds(previous_gap, 0, tolerance),
        _exceeds(0, gap, tolerance) & ~_exceeds(0, previous_gap, tolerance),
    )


def relative_volatility(atr: Column, close: Column, tolerance: float = 0.0) -> Column:
    """Return the average true range divided by the close, or null if the close is zero."""
    return F.try_divide(atr, _snap_to_zero(close, tolerance))


def price_direction(close: Column, previous_close: Column) -> Column:
    """Return the same-day label: 1 if the close is flat or up, -1 if down or either is null."""
    return F.when(close >= previous_close, 1).otherwise(-1)


def later_direction(close: Column, later_close: Column) -> Column:
    """Return the forward label: 1 if ``later_close`` is flat or up, -1 if down, null if unknown."""
    return F.when(later_close >= close, 1).when(later_close < close, -1)


def _signal(is_up: Column, is_down: Column) -> Column:
    return F.when(is_up, 1).when(is_down, -1).otherwise(0)


def _dual_threshold_signal(
    first: Column, second: Column, high: int, low: int, tolerance: float
) -> Column:
    return _signal(
        _exceeds(first, high, tolerance) & _exceeds(second, high, tolerance),
        _exceeds(low, first, tolerance) & _exceeds(low, second, tolerance),
    )


def _exceeds(left: Column | int, right: Column | int, tolerance: float) -> Column:
    return left - right >= tolerance if tolerance else left > right


def _snap_to_zero(value: Column, tolerance: float) -> Column:
    return (
        F.when(F.abs(value) < tolerance, 0.0).otherwise(value) if tolerance else value
    )
