"""Trading signals over full price histories, and their historical performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.reshaping import stack_columns
from tickerloom.functions.signals import band_position, relative_volatility
from tickerloom.operators.features import with_close_features, with_signals
from tickerloom.operators.indicators import to_price_table, with_indicators
from tickerloom.operators.windows import history, ma_crossover, next_day_direction
from tickerloom.plans.inputs import read_bars, read_prices
from tickerloom.schemas import DAY_KEY, SIGNALS

__all__ = [
    "signals_from_bars",
    "ma_crossover_events",
    "signal_hit_rates",
    "approx_indicator_quantiles",
]

# Computed indicators that differ by less than this tolerance are treated as equal.
NOISE_TOLERANCE = 1e-7

DIRECTIONAL_SIGNALS = (
    "trend_3_day",
    "band_signal",
    "macd_signal_direction",
    "macd_trend",
    "rsi_signal",
    "stoch_signal",
    "ma_crossover",
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def signals_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators from the bars and return the eight signals for every complete bar."""
    prices = to_price_table(with_indicators(read_bars(spark, data_dir)))
    return with_signals(prices, NOISE_TOLERANCE).select(*DAY_KEY, *SIGNALS)


def ma_crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's EMA crosses its SMA."""
    window = history()
    events = (
        read_prices(spark, data_dir, ["close", "sma", "ema"])
        .withColumns(
            {"ma_crossover": ma_crossover(), "row": F.row_number().over(window)}
        )
        .filter("ma_crossover != 0")
    )
    row_gap = (events.row - F.lag("row").over(window)).cast("bigint")
    return events.select(
        *DAY_KEY, "ma_crossover", "close", row_gap.alias("rows_since_previous")
    )


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the next close moved as predicted, per symbol, signal and direction."""
    signals = with_signals(with_close_features(read_prices(spark, data_dir)))
    signal_exprs = {name: [f"int({name})"] for name in DIRECTIONAL_SIGNALS}
    triggered = (
        signals.withColumn("outcome", next_day_direction())
        .select(
            "symbol", "outcome", stack_columns(signal_exprs, "signal", "signal_value")
        )
        .filter("outcome IS NOT NULL AND signal_value != 0")
    )
    hit_counts = triggered.groupBy("symbol", "signal", "signal_value").agg(
        F.expr("count(*) AS n"), F.expr("count_if(outcome = signal_value) AS hits")
    )
    return hit_counts.selectExpr("*", "hits / n AS hit_rate")


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily 5%, 50% and 95% quantiles of four measures across all symbols."""
    prices = read_prices(spark, data_dir)
    bands = (prices.lower_band, prices.middle_band, prices.upper_band)
    measures = {
        "volume": prices.volume.cast("double"),
        "rsi": prices.rsi,
        "band_position": band_position(prices.close, *bands),
        "relative_volatility": relative_volatility(prices.atr, prices.close),
    }
    quantile_exprs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n, "
        f"percentile_approx({name}, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS q)"
        for name in measures
    )
    return (
        prices.withColumns(measures)
        .groupBy("date")
        .agg(F.expr(f"array({quantile_exprs}) AS sketches"))
        .selectExpr("date", "inline(sketches)")
        .filter("n > 0")
        .selectExpr("date", "measure", "n", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )
