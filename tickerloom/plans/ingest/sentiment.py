"""Ingestion of news sentiment.

A failed response never fails a load. The daily load quarantines it; the upsert skips it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import utc_date
from tickerloom.operators.merging import (
    SENTIMENT_RECORD_VALUES,
    to_store_rows,
    build_merge_result,
    detect_sentiment_changes,
)
from tickerloom.operators.rows import filter_fetch_dates, filter_run_date
from tickerloom.schemas import TICKER_KEY
from tickerloom.session import cached
from tickerloom.sources.quarantine import screened_sentiment
from tickerloom.sources.sentiment_feed import (
    decode_responses,
    deduplicate_records,
    parse_sentiment_payload,
)
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse, scan_payloads

__all__ = ["daily_sentiment_ingest", "sentiment_history_upsert"]


def daily_sentiment_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
) -> DataFrame:
    """Load each ticker's news count and score for the run date and return the store.

    A response's run date is its UTC fetch date. Pass the same date as both bounds for a single run,
    or omit a bound to catch up. All runs are processed in one pass, and existing days are skipped.
    """
    payloads = scan_payloads(spark, data_dir, "sentiment_payloads")
    run_payloads = filter_fetch_dates(payloads, first_run_date, last_run_date)
    store = load_sentiment(run_payloads, Warehouse(spark, out_dir))
    return store.read().select(*TICKER_KEY, *SENTIMENT_RECORD_VALUES)


def load_sentiment(payloads: DataFrame, warehouse: Warehouse) -> Table:
    """Append each response's records for its fetch date and return the store."""
    store = warehouse.store("news_sentiment")
    with screened_sentiment(payloads, warehouse) as decoded:
        run_date_records = filter_run_date(
            parse_sentiment_payload(decoded), utc_date("fetched_at")
        )
        store.append_if_absent(to_store_rows(deduplicate_records(run_date_records)))
    return store


def sentiment_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late and revised records into the store and return it with each row's action."""
    store = Warehouse(spark, out_dir).working_copy("news_sentiment", data_dir)
    existing = store.read()
    decoded = decode_responses(scan_payloads(spark, data_dir, "sentiment_payloads"))
    return build_merge_result(
        existing, merge_sentiment(decoded, store), TICKER_KEY, SENTIMENT_RECORD_VALUES
    )


def merge_sentiment(decoded: DataFrame, store: Table) -> DataFrame:
    """Append new and changed rows from the decoded responses to the store and return them."""
    with cached(
        to_store_rows(deduplicate_records(parse_sentiment_payload(decoded)))
    ) as incoming:
        return store.append(
            detect_sentiment_changes(incoming, store.near(incoming, keys=()))
        )
