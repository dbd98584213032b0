"""Ingestion of prices and vendor indicators.

A malformed payload never fails a load. The daily load quarantines it; jobs that reprocess the
same payloads for their full histories skip it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.operators.merging import (
    to_store_rows,
    build_merge_result,
    detect_price_changes,
)
from tickerloom.operators.rows import (
    filter_fetch_dates,
    sort_series,
    with_constant_columns,
)
from tickerloom.schemas import BAR_VALUES, DAY_KEY, PRICE_VALUES
from tickerloom.session import cached
from tickerloom.sources.price_feed import (
    decode_feeds,
    join_indicators,
    parse_indicator_payload,
    parse_price_payload,
)
from tickerloom.sources.quarantine import screened_prices
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse, scan_payloads

__all__ = [
    "daily_price_ingest",
    "decode_price_history",
    "decode_indicator_history",
    "price_history_backfill",
    "price_corrections_upsert",
]

# Each run loads the last completed trading day, which is the day before the run date.
LAG_DAYS = 1


def daily_price_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
) -> DataFrame:
    """Load the previous day's bar and indicators for every symbol and return the price store.

    A payload's run date is its UTC fetch date. Pass the same date as both bounds for a single run,
    or omit a bound to catch up. All runs are processed in one pass, and existing days are skipped.
    """
    payloads = scan_payloads(spark, data_dir, "price_payloads")
    run_payloads = filter_fetch_dates(payloads, first_run_date, last_run_date)
    store = load_prices(run_payloads, Warehouse(spark, out_dir))
    return store.read().select(*DAY_KEY, *PRICE_VALUES)


def load_prices(payloads: DataFrame, warehouse: Warehouse) -> Table:
    """Append each payload's prices for the day before its fetch date and return the store."""
    store = warehouse.store("daily_prices")
    previous_day = F.date_sub(utc_date("fetched_at"), LAG_DAYS)
    with screened_prices(payloads, warehouse, only_day=previous_day) as decoded:
        store.append_if_absent(to_store_rows(join_indicators(decoded)))
    store.ensure()
    return store


def decode_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every symbol's full bar history, using only the price feed."""
    bars = parse_price_payload(scan_payloads(spark, data_dir, "price_payloads"))
    sorted_bars = sort_series(bars.select(*DAY_KEY, *BAR_VALUES, "fetch_id"))
    return Warehouse(spark, out_dir).table("decoded_bars").replace(sorted_bars)


def decode_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vendor value per symbol, day and indicator, in long format."""
    return parse_indicator_payload(scan_payloads(spark, data_dir, "price_payloads"))


def price_history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill days missing from the price store and return the inserted rows.

    The daily load keeps one day per fetch, so a missed run leaves a gap that only the histories
    in later payloads can fill. Existing days are left unchanged, even if they have been restated.
    """
    store = Warehouse(spark, out_dir).working_copy("daily_prices", data_dir)
    fetched = join_indicators(
        decode_feeds(scan_payloads(spark, data_dir, "price_payloads"))
    )
    inserted = store.append_if_absent(
        with_constant_columns(to_store_rows(fetched), action="inserted")
    )
    return inserted.select(*DAY_KEY, *PRICE_VALUES, "fetch_id")


def price_corrections_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated days into the price store and return it with each row's action."""
    store = Warehouse(spark, out_dir).working_copy("daily_prices", data_dir)
    existing = store.read()
    appended = merge_prices(
        decode_feeds(scan_payloads(spark, data_dir, "price_payloads")), store
    )
    return build_merge_result(existing, appended, DAY_KEY, PRICE_VALUES)


def merge_prices(decoded: DataFrame, store: Table) -> DataFrame:
    """Append new and changed rows from the decoded payloads to the store and return them."""
    with cached(to_store_rows(join_indicators(decoded))) as incoming:
        return store.append(detect_price_changes(incoming, store.near(incoming)))
