"""Streaming payload ingestion. Unlike the daily loads, these jobs keep every day in a payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.merging import (
    SENTIMENT_RECORD_VALUES,
    to_store_rows,
    filter_newer_fetches,
)
from tickerloom.operators.rows import repartition_small_scan
from tickerloom.schemas import DAY_KEY, PRICE_VALUES, SERIES_KEY, TICKER_KEY
from tickerloom.session import cached
from tickerloom.sources.macro_feed import decode_series, parse_macro_payload
from tickerloom.sources.price_feed import join_indicators
from tickerloom.sources.quarantine import screened_prices, screened_sentiment
from tickerloom.sources.sentiment_feed import (
    deduplicate_records,
    parse_sentiment_payload,
)
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

__all__ = ["stream_price_ingest", "stream_sentiment_ingest", "stream_macro_ingest"]

VINTAGE_SCHEMA = (
    "indicator string, date date, initial_value double, latest_value double"
)


def stream_price_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert all days from new price payloads into the price store and return its current rows."""
    job = StreamJob("price_ingest", data_dir, Warehouse(spark, out_dir), pace)
    store = job.warehouse.store("daily_prices")

    def process_batch(payloads_df: DataFrame) -> None:
        with screened_prices(
            repartition_small_scan(payloads_df), job.warehouse
        ) as decoded_df:
            _upsert_fetched(join_indicators(decoded_df), store)

    job.run(job.read("price_payloads"), process_batch)
    return store.current().select(*DAY_KEY, *PRICE_VALUES, "fetch_id")


def stream_sentiment_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert all dated payload records into the sentiment store and return its current rows."""
    job = StreamJob("sentiment_ingest", data_dir, Warehouse(spark, out_dir), pace)
    store = job.warehouse.store("news_sentiment")

    def process_batch(payloads_df: DataFrame) -> None:
        with screened_sentiment(
            repartition_small_scan(payloads_df), job.warehouse
        ) as decoded_df:
            _upsert_fetched(
                deduplicate_records(parse_sentiment_payload(decoded_df)), store
            )

    job.run(job.read("sentiment_payloads"), process_batch)
    return store.current().select(*TICKER_KEY, *SENTIMENT_RECORD_VALUES, "fetch_id")


def stream_macro_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert and return the first and latest fetched value of each macro observation."""
    job = StreamJob("macro_ingest", data_dir, Warehouse(spark, out_dir), pace)
    store = job.warehouse.table("macro_vintages", VINTAGE_SCHEMA, SERIES_KEY)
    observations_df = parse_macro_payload(decode_series(job.read("macro_payloads")))
    vintages_df = observations_df.groupBy(*SERIES_KEY).agg(
        F.expr("min_by(value, struct(fetch_id, -priority)) AS initial_value"),
        F.expr("max_by(value, struct(fetch_id, priority)) AS latest_value"),
    )
    job.run(vintages_df, store.upsert)
    return store.current()


def _upsert_fetched(fetched_df: DataFrame, store: Table) -> None:
    incoming_df = to_store_rows(fetched_df)
    if not store.exists():
        store.upsert(incoming_df)
        return
    with cached(incoming_df):
        store.upsert(
            filter_newer_fetches(incoming_df, store.near(incoming_df), store.keys)
        )
