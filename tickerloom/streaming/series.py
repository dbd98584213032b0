"""Incremental updates of time series values that depend on a symbol's earlier rows.

Both jobs apply the batch operators to only the range of stored history that a micro-batch affects,
so a late or corrected day updates exactly the rows that depend on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.features import LONG_AVERAGE_ROWS, with_close_features
from tickerloom.operators.versions import current_prices, latest_per_key
from tickerloom.operators.windows import trailing_window
from tickerloom.plans.indicators.tables import (
    indicator_history,
    recompute_affected_history,
)
from tickerloom.schemas import DAY_KEY, value_columns_ddl
from tickerloom.session import cached
from tickerloom.sources.layout import YEARLY_BUCKETED_LAYOUT
from tickerloom.sources.updates import merge_arrivals_with_history
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

__all__ = ["stream_window_features", "stream_indicator_state"]

FEATURE_SCHEMA = (
    "symbol string, date date, row_id bigint, close double, moving_avg_7_day double, "
    "moving_avg_30_day double, prev_close double, prev_close_2 double, prev_close_3 double, "
    "price_diff_1_day double, trend_3_day int, price_direction int"
)
ENOUGH_CLOSES_CONDITION = f"count_if(date < changed_from) >= {LONG_AVERAGE_ROWS - 1}"

STATE_VALUES = ("close", "ema", "rsi", "macd", "macd_signal", "atr")
STATE_SCHEMA = (
    f"symbol string, bars bigint, date date, {value_columns_ddl(STATE_VALUES)}"
)


def stream_window_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update moving averages, lags, trend and label as prices arrive, and return them."""
    job = StreamJob("window_features", data_dir, Warehouse(spark, out_dir), pace)
    features_table = job.warehouse.table(
        "window_features", FEATURE_SCHEMA, DAY_KEY, layout=YEARLY_BUCKETED_LAYOUT
    )

    def process_batch(prices_df: DataFrame) -> None:
        merged_df = merge_arrivals_with_history(
            features_table,
            current_prices(prices_df, ["close"]),
            ENOUGH_CLOSES_CONDITION,
        )
        needs_update = F.bool_or("arrived").over(trailing_window(LONG_AVERAGE_ROWS))
        features_table.upsert(
            with_close_features(merged_df.withColumn("due", needs_update)).filter("due")
        )

    job.run(job.read("daily_prices").select(*DAY_KEY, "row_id", "close"), process_batch)
    return features_table.current().drop("row_id")


def stream_indicator_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update each symbol's latest recursive indicators as bars arrive, and return them."""
    job = StreamJob("indicator_state", data_dir, Warehouse(spark, out_dir), pace)
    history_table = indicator_history(job.warehouse)
    state_table = job.warehouse.table("indicator_state", STATE_SCHEMA, ["symbol"])

    def process_batch(bars_df: DataFrame) -> None:
        with cached(
            recompute_affected_history(history_table, bars_df)
        ) as recomputed_df:
            history_table.upsert(recomputed_df.filter("affected"))
            state_table.upsert(latest_per_key(recomputed_df, ["symbol"], "bars"))

    job.run(job.read("price_bars"), process_batch)
    # A symbol whose bars were all invalidated by corrections is stored with a null bar count.
    return state_table.current().filter("bars IS NOT NULL")
