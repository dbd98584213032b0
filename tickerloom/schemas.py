"""Column groups and the schemas of all job input tables."""

from collections.abc import Iterable

DAY_KEY = ("symbol", "date")
TICKER_KEY = ("ticker", "date")
SERIES_KEY = ("indicator", "date")

BAR_VALUES = ("open", "high", "low", "close", "volume")
INDICATORS = (
    "rsi",
    "macd",
    "macd_signal",
    "macd_histogram",
    "stochastic_k",
    "stochastic_d",
    "atr",
    "lower_band",
    "middle_band",
    "upper_band",
    "sma",
    "ema",
)
PRICE_VALUES = (*BAR_VALUES, *INDICATORS)
SENTIMENT_VALUES = ("sentiment_score", "news_count")

# Maps the vendor's name for each macro series to its column name.
MACRO_SERIES = {
    "CPI": "consumer_price_index",
    "UNEMPLOYMENT": "unemployment_rate",
    "FEDERAL_FUNDS_RATE": "federal_funds_rate",
}
MACRO_VALUES = tuple(MACRO_SERIES.values())

WINDOW_FEATURES = (
    "moving_avg_7_day",
    "moving_avg_30_day",
    "prev_close",
    "prev_close_2",
    "prev_close_3",
    "price_diff_1_day",
    "trend_3_day",
)
SIGNALS = (
    "band_position",
    "band_signal",
    "macd_signal_direction",
    "macd_trend",
    "rsi_signal",
    "stoch_signal",
    "ma_crossover",
    "relative_volatility",
)
MODEL_INPUTS = (
    "close",
    "volume",
    *SENTIMENT_VALUES,
    *WINDOW_FEATURES,
    *INDICATORS,
    *SIGNALS,
)
LABEL = "price_direction"

METRICS = ("precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc")

# Each model term adds weight * (input - mean) / scale to the log-odds of a price increase.
TERMS_TYPE = (
    "array<struct<feature: string, mean: double, scale: double, weight: double>>"
)


def value_columns_ddl(columns: Iterable[str]) -> str:
    """Build the DDL for numeric columns: bigint for volume (a share count), otherwise double."""
    return ", ".join(
        f"{name} {'bigint' if name == 'volume' else 'double'}" for name in columns
    )


# Except in watch_lists, the first column is an ingestion sequence id: a higher id is a later
# version, and rows with the same id and key are duplicates from a retried write.
INPUT_SCHEMAS = {
    "price_payloads": (
        "fetch_id bigint, symbol string, price string, rsi string, macd string, stoch string, "
        "atr string, bbands string, sma string, ema string, fetched_at timestamp"
    ),
    "sentiment_payloads": "fetch_id bigint, http_status int, payload string, fetched_at timestamp",
    "macro_payloads": "fetch_id bigint, indicator string, payload string, fetched_at timestamp",
    "daily_prices": (
        f"row_id bigint, symbol string, date date, {value_columns_ddl(PRICE_VALUES)}, "
        "loaded_at timestamp"
    ),
    "price_bars": (
        f"row_id bigint, symbol string, date date, {value_columns_ddl(BAR_VALUES)}, loaded_at timestamp"
    ),
    "news_sentiment": (
        "row_id bigint, ticker string, date date, news_count bigint, sentiment_score string, "
        "loaded_at timestamp"
    ),
    "macro_indicators": (
        f"row_id bigint, date date, {value_columns_ddl(MACRO_VALUES)}, loaded_at timestamp"
    ),
    "direction_scores": (
        "score_id bigint, symbol string, date date, actual int, "
        "probs array<struct<label: int, prob: double>>, scored_at timestamp"
    ),
    "direction_models": (
        f"version_id bigint, symbol string, intercept double, terms {TERMS_TYPE}, "
        "trained_at timestamp"
    ),
    "watch_lists": "list_id bigint, symbol string",
}
