"""Daily ingestion: prices and sentiment every day, then macro series on the first of the month."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date, utc_midnight
from tickerloom.operators.joins import filter_new_rows
from tickerloom.operators.rows import (
    filter_fetch_dates,
    repartition_small_scan,
    union_by_name,
    with_constant_columns,
)
from tickerloom.plans.ingest.macro import load_macro
from tickerloom.plans.ingest.prices import LAG_DAYS, load_prices
from tickerloom.plans.ingest.sentiment import load_sentiment
from tickerloom.session import checkpoint_to_shared_dir, run_in_parallel
from tickerloom.sources.warehouse import Warehouse, scan_table

__all__ = ["daily_ingest_run"]

# Maps each feed to its landing table and loader.
FEED_LOADERS = {
    "prices": ("price_payloads", load_prices),
    "sentiment": ("sentiment_payloads", load_sentiment),
    "macro": ("macro_payloads", load_macro),
}
LOAD_KEY = ("feed", "run_date")
LEDGER_SCHEMA = "feed string, run_date date, payloads bigint, rows_added bigint"


def daily_ingest_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
    dates_per_step: int = 100,
) -> DataFrame:
    """Run all pending loads and return the ledger of completed loads.

    A load is pending for a run date if payloads were fetched on that UTC day, and becomes pending
    again if more land later. A backlog is processed in date order, in batches of ``dates_per_step``
    run dates. Each batch takes one pass per feed and is equivalent to running its dates one by one.
    A batch is recorded in the ledger only after its loads complete, and loads skip existing rows,
    so an interrupted run can safely be restarted.
    """
    warehouse = Warehouse(spark, out_dir)
    ledger = warehouse.table("ingest_ledger", LEDGER_SCHEMA, LOAD_KEY)
    payloads_by_feed = {
        feed: filter_fetch_dates(
            scan_table(spark, data_dir, table), first_run_date, last_run_date
        )
        for feed, (table, _) in FEED_LOADERS.items()
    }
    unprocessed = filter_new_rows(
        _count_payloads_per_load(payloads_by_feed),
        ledger.current(),
        [*LOAD_KEY, "payloads"],
    )
    pending = checkpoint_to_shared_dir(unprocessed)
    # Safe to collect: there are at most three rows per calendar day.
    pending_keys = set(pending.select(*LOAD_KEY).collect())
    for batch in batched(
        sorted({run_date for _, run_date in pending_keys}), dates_per_step
    ):
        dates_by_feed = {
            feed: [day for day in batch if (feed, day) in pending_keys]
            for feed in FEED_LOADERS
        }
        row_counts = _load_all_feeds(payloads_by_feed, dates_by_feed, warehouse)
        completed = pending.filter(pending.run_date.between(batch[0], batch[-1]))
        ledger.upsert(completed.join(row_counts, list(LOAD_KEY), "left").fillna(0))
    return ledger.current()


def _count_payloads_per_load(payloads_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct payloads per feed and run date."""
    fetches = union_by_name(
        with_constant_columns(
            payloads.select("fetch_id", utc_date("fetched_at").alias("run_date")),
            feed=feed,
        )
        for feed, payloads in payloads_by_feed.items()
    )
    scheduled = fetches.filter("feed != 'macro' OR day(run_date) = 1")
    return scheduled.groupBy(*LOAD_KEY).agg(
        F.count_distinct("fetch_id").alias("payloads")
    )


def _load_all_feeds(
    payloads_by_feed: Mapping[str, DataFrame],
    dates_by_feed: Mapping[str, list[date]],
    warehouse: Warehouse,
) -> DataFrame:
    """Load prices and sentiment in parallel, then macro, each for its own run dates."""

    def load(feed: str) -> DataFrame:
        return _load_feed(feed, payloads_by_feed[feed], dates_by_feed[feed], warehouse)

    daily_tasks = [
        partial(load, feed) for feed in ("prices", "sentiment") if dates_by_feed[feed]
    ]
    row_counts = run_in_parallel(warehouse.spark, *daily_tasks)
    if dates_by_feed["macro"]:
        row_counts.append(load("macro"))
    return union_by_name(row_counts)


def _load_feed(
    feed: str, payloads: DataFrame, dates: list[date], warehouse: Warehouse
) -> DataFrame:
    """Load one feed for the given run dates and return ``rows_added`` per run date.

    Rows are counted in the store by their source fetch, so the count is the same whether they
    were written by this attempt or by an earlier, interrupted one.
    """
    _, loader = FEED_LOADERS[feed]
    run_payloads = filter_fetch_dates(payloads, dates[0], dates[-1]).filter(
        utc_date("fetched_at").isin(dates)
    )
    store = loader(repartition_small_scan(run_payloads), warehouse)
    earliest_day = None if feed == "macro" else dates[0] - timedelta(days=LAG_DAYS)
    stored = store.versions(store.layout.between(earliest_day, None))

    fetches = run_payloads.selectExpr(
        "fetch_id AS row_id", "fetched_at AS loaded_at"
    ).distinct()
    recent = stored.filter(stored.loaded_at >= utc_midnight(dates[0]))
    fetch_counts = (
        recent.groupBy(*fetches.columns).count().join(fetches, fetches.columns)
    )
    by_run_date = fetch_counts.groupBy(utc_date("loaded_at").alias("run_date"))
    return with_constant_columns(
        by_run_date.agg(F.sum("count").alias("rows_added")), feed=feed
    )
