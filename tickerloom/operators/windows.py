"""Window expressions over each symbol's price history.

Frames are row-based, so they count trading days regardless of gaps between dates. They share the
same partitioning and ordering, so any number of them requires only one shuffle and sort.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.dates import next_week_bounds
from tickerloom.functions.signals import crossover, later_direction

LAGGED_CLOSES = {"prev_close": 1, "prev_close_2": 2, "prev_close_3": 3}

# Next week's Friday is at most this many days ahead, which also bounds the row offset.
NEXT_WEEK_LOOKAHEAD = 11


def history() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(span: int) -> WindowSpec:
    """Return a window over the current row and the ``span - 1`` preceding rows."""
    return history().rowsBetween(1 - span, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return history().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(value: Column | str, default: float = 0.0) -> Column:
    """Forward-fill nulls with no lookback limit, using ``default`` for leading nulls."""
    return F.coalesce(
        F.last(value, ignorenulls=True).over(expanding_window()), F.lit(default)
    )


def moving_average(value: Column | str, span: int) -> Column:
    """Average the non-null values in the last ``span`` rows, allowing partial windows."""
    return F.avg(value).over(trailing_window(span))


def strict_moving_average(value: Column | str, span: int) -> Column:
    """Average the last ``span`` values, returning null if any is missing."""
    # Propagating nulls through the sum as NaN is much cheaper than an extra count per frame.
    total = F.sum(F.coalesce(value, F.lit(math.nan))).over(trailing_window(span))
    return F.when(has_min_rows(span), F.nanvl(total, F.lit(None)) / span)


def has_min_rows(span: int) -> Column:
    """Return whether the symbol has at least ``span`` rows up to and including the current row."""
    return F.row_number().over(history()) >= span


def lagged_closes() -> dict[str, Column]:
    """Return the close lagged by one, two and three rows, keyed by column name."""
    window = history()
    return {
        name: F.lag("close", offset).over(window)
        for name, offset in LAGGED_CLOSES.items()
    }


def price_diff() -> Column:
    """Return the change in close from the previous row. Requires the lagged close columns."""
    return F.expr("close - prev_close")


def trend_3_day() -> Column:
    """Return 1 if the prior three closes strictly increase, else -1. Requires the lagged closes."""
    return F.expr(
        "if(prev_close > prev_close_2 AND prev_close_2 > prev_close_3, 1, -1)"
    )


def ma_crossover(tolerance: float = 0.0) -> Column:
    """Return 1 where ``ema`` crosses above ``sma``, -1 where it crosses below, otherwise 0."""
    spread = F.expr("ema - sma")
    return crossover(spread, F.lag(spread).over(history()), tolerance)


def next_close() -> Column:
    """Return the next row's close."""
    return F.lead("close").over(history())


def next_day_direction() -> Column:
    """Return the direction of the next close, a label the current row's features do not leak."""
    return later_direction(F.col("close"), next_close())


def next_week_close() -> Column:
    """Return the last non-null close from Monday to Friday of the following calendar week.

    Requires one row per symbol and date. Uses ``lead`` over the date-ordered window, because
    ordering by week would sort the rows again, including every column added by other windows.
    """
    window, (monday, friday) = history(), next_week_bounds("date")

    def lead_close(offset: int) -> Column:
        in_next_week = F.lead("date", offset).over(window).between(monday, friday)
        return F.when(in_next_week, F.lead("close", offset).over(window))

    return F.coalesce(
        *(lead_close(offset) for offset in range(NEXT_WEEK_LOOKAHEAD, 0, -1))
    )


def is_among_latest(n: int) -> Column:
    """Return whether the row is one of the latest ``n`` rows for its symbol."""
    return F.lead("date", n).over(history()).isNull()


def latest_rows(df: DataFrame, n: int, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return up to ``n`` rows with the latest dates for each key."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("date"))
    ranked = df.withColumn("recency", F.row_number().over(newest_first))
    return ranked.filter(f"recency <= {n}").drop("recency")
