"""Recursive indicators (EMA, MACD, RSI and ATR), which window functions cannot express.

Each function takes the columns of one symbol's bars in date order, with NaN for missing values,
and returns new columns. If the bars already contain one of those columns, its precomputed leading
values are kept and the recurrence resumes from the last of them.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

ColumnArrays = Mapping[str, np.ndarray]


def ema(bars: ColumnArrays, span: int) -> ColumnArrays:
    """Compute the exponential moving average of the close."""
    return {"ema": _ema(bars["close"], span, bars.get("ema"))}


def macd(bars: ColumnArrays, fast: int, slow: int, signal: int) -> ColumnArrays:
    """Compute Appel's MACD line, signal line and histogram."""
    ema_fast = _ema(bars["close"], fast, bars.get("ema_fast"))
    ema_slow = _ema(bars["close"], slow, bars.get("ema_slow"))
    macd_line = ema_fast - ema_slow
    signal_line = _ema(macd_line, signal, bars.get("macd_signal"))
    return {
        "ema_fast": ema_fast,
        "ema_slow": ema_slow,
        "macd": macd_line,
        "macd_signal": signal_line,
        "macd_histogram": macd_line - signal_line,
    }


def rsi(bars: ColumnArrays, span: int) -> ColumnArrays:
    """Compute Wilder's relative strength index, which is 50 if the price has never changed."""
    change = np.diff(bars["close"], prepend=np.nan)
    gain = _exponential_smoothing(
        np.maximum(change, 0), span, 1 / span, bars.get("avg_gain")
    )
    loss = _exponential_smoothing(
        np.maximum(-change, 0), span, 1 / span, bars.get("avg_loss")
    )
    gain_ratio = np.divide(
        gain, gain + loss, out=np.full_like(gain, 0.5), where=gain + loss != 0
    )
    return {"avg_gain": gain, "avg_loss": loss, "rsi": 100 * gain_ratio}


def atr(bars: ColumnArrays, span: int) -> ColumnArrays:
    """Compute Wilder's true range and average true range."""
    high, low = bars["high"], bars["low"]
    prev_close = np.append(np.nan, bars["close"])[:-1]
    true_range = np.maximum.reduce(
        [high - low, abs(high - prev_close), abs(low - prev_close)]
    )
    return {
        "true_range": true_range,
        "atr": _exponential_smoothing(true_range, span, 1 / span, bars.get("atr")),
    }


def _ema(values: np.ndarray, span: int, precomputed: np.ndarray | None) -> np.ndarray:
    return _exponential_smoothing(values, span, 2 / (span + 1), precomputed)


def _exponential_smoothing(
    values: np.ndarray, span: int, alpha: float, precomputed: np.ndarray | None
) -> np.ndarray:
    """Smooth with factor ``alpha``, seeded with the mean of the first ``span`` non-NaN values."""
    result = np.full(len(values), np.nan) if precomputed is None else precomputed.copy()
    if np.isnan(result).all():
        seed_indices = np.flatnonzero(~np.isnan(values))[:span]
        if len(seed_indices) < span:
            return result
        result[seed_indices[-1]] = values[seed_indices].mean()
    start = np.flatnonzero(~np.isnan(result))[-1]
    seeded = np.append(result[start], values[start + 1 :])
    result[start:] = pd.Series(seeded).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    return result
