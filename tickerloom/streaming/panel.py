"""Incremental updates of the panel and predictions from the price and sentiment streams.

A stream-stream outer join would need a watermark and would pair every version of a price with
every version of its sentiment. Instead, the streams are unioned and each micro-batch is merged
with the stored rows it affects, so Spark keeps no streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.features import LONG_AVERAGE_ROWS, build_latest_features
from tickerloom.operators.panel import join_macro
from tickerloom.operators.rows import (
    nullify_non_finite,
    union_by_name,
    with_constant_columns,
)
from tickerloom.operators.scoring import PREDICTION, predict_direction
from tickerloom.operators.versions import latest_per_key, with_sentiment_symbol
from tickerloom.plans.inputs import read_models
from tickerloom.schemas import (
    DAY_KEY,
    MACRO_VALUES,
    PRICE_VALUES,
    SENTIMENT_VALUES,
    value_columns_ddl,
)
from tickerloom.session import cached
from tickerloom.sources.layout import YEARLY_BUCKETED_LAYOUT, MONTHLY_LAYOUT
from tickerloom.sources.updates import read_affected_history
from tickerloom.sources.warehouse import Warehouse, scan_table
from tickerloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

__all__ = ["stream_market_panel", "stream_live_predictions"]

DAY_SCHEMA = (
    f"symbol string, date date, {value_columns_ddl(PRICE_VALUES)}, "
    "sentiment_score double, news_count bigint"
)
PANEL_SCHEMA = (
    f"{DAY_SCHEMA}, {value_columns_ddl(MACRO_VALUES)}, price_id bigint, news_id bigint"
)
VALUES_BY_SOURCE_ID = {"price_id": PRICE_VALUES, "news_id": SENTIMENT_VALUES}
SOURCE_ROW_SCHEMA = f"{DAY_SCHEMA}, is_price boolean, row_id bigint"
SOURCE_ROW_KEY = (*DAY_KEY, "is_price")
LIVE_PREDICTION_SCHEMA = (
    f"symbol string, date date, version_id bigint, prob_up double, {PREDICTION} int"
)

# The latest day's features need the longest moving average window and the last known sentiment.
ENOUGH_DAYS_CONDITION = (
    f"count(*) >= {LONG_AVERAGE_ROWS} AND count(sentiment_score) > 0"
)


def stream_market_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert the panel rows whose price or sentiment is new or changed, and return the panel.

    The stored table keeps the row id from each source. Rows with a null ``price_id`` hold sentiment
    that has no matching price yet, and are excluded from the result.
    """
    job = StreamJob("market_panel", data_dir, Warehouse(spark, out_dir), pace)
    panel_table = job.warehouse.table(
        "live_panel", PANEL_SCHEMA, DAY_KEY, layout=MONTHLY_LAYOUT
    )

    def process_batch(sides: DataFrame) -> None:
        with cached(_merge_sources(_with_source_ids(sides))) as incoming_df:
            merged_df = _merge_sources(
                union_by_name([panel_table.near(incoming_df), incoming_df])
            )
            panel_table.upsert(
                join_macro(merged_df, scan_table(spark, data_dir, "macro_indicators"))
            )

    job.run(_union_source_streams(job), process_batch)
    return (
        panel_table.current().filter("price_id IS NOT NULL").drop(*VALUES_BY_SOURCE_ID)
    )


def stream_live_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Score the latest day of each symbol that has new rows, and return all current predictions."""
    job = StreamJob("live_predictions", data_dir, Warehouse(spark, out_dir), pace)
    inputs_table = job.warehouse.table(
        "live_inputs",
        SOURCE_ROW_SCHEMA,
        SOURCE_ROW_KEY,
        "row_id",
        YEARLY_BUCKETED_LAYOUT,
    )
    predictions_table = job.warehouse.table(
        "live_predictions", LIVE_PREDICTION_SCHEMA, ["symbol"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        has_history = inputs_table.exists()
        incoming_df = inputs_table.upsert(
            latest_per_key(batch_df, SOURCE_ROW_KEY, "row_id")
        )
        if has_history:
            trading_days_df = read_affected_history(
                inputs_table, _build_trading_days, incoming_df, ENOUGH_DAYS_CONDITION
            )
        else:
            trading_days_df = _build_trading_days(incoming_df)
        features_df = build_latest_features(trading_days_df, 1)
        predictions_table.upsert(
            predict_direction(features_df, read_models(spark, data_dir))
        )

    job.run(_union_source_streams(job), process_batch)
    return predictions_table.current()


def _union_source_streams(job: StreamJob) -> DataFrame:
    """Union the price and sentiment streams, tagging each row's source with ``is_price``."""
    version_key = (*DAY_KEY, "row_id")
    prices_df = nullify_non_finite(job.read("daily_prices")).select(
        *version_key, *PRICE_VALUES
    )
    sentiment_df = with_sentiment_symbol(job.read("news_sentiment")).select(
        *version_key, *SENTIMENT_VALUES
    )
    return union_by_name(
        [
            with_constant_columns(prices_df, is_price=True),
            with_constant_columns(sentiment_df, is_price=False),
        ]
    )


def _build_trading_days(sides: DataFrame) -> DataFrame:
    """Return the latest price and sentiment values for each symbol and day that has a price row."""
    return (
        _merge_sources(_with_source_ids(sides))
        .filter("price_id IS NOT NULL")
        .drop(*VALUES_BY_SOURCE_ID)
    )


def _with_source_ids(sides: DataFrame) -> DataFrame:
    return sides.selectExpr(
        "*",
        "if(is_price, row_id, null) AS price_id",
        "if(is_price, null, row_id) AS news_id",
    )


def _merge_sources(df: DataFrame) -> DataFrame:
    """Aggregate to one row per symbol and day, keeping each source's highest id and its values."""
    return df.groupBy(*DAY_KEY).agg(
        *(F.max(id_column).alias(id_column) for id_column in VALUES_BY_SOURCE_ID),
        *(
            F.expr(f"max_by({name}, {id_column}) AS {name}")
            for id_column in VALUES_BY_SOURCE_ID
            for name in VALUES_BY_SOURCE_ID[id_column]
        ),
    )
