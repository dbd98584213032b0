"""Test ingest jobs that are rerun, split into batches, interrupted and resumed."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pytest

from tests.builders import (
    at,
    day,
    append_input_rows,
    price_payload,
    stopped_while_writing,
)
from tests.compare import assert_results_equal, run_expected_sql, rows
from tickerloom.operators.versions import current_sentiment
from tickerloom.plans.features.panel import merge_market_panel
from tickerloom.plans.ingest.daily_run import daily_ingest_run
from tickerloom.plans.ingest.layout import compact_price_store, union_symbol_tables
from tickerloom.plans.ingest.macro import monthly_macro_ingest
from tickerloom.plans.ingest.prices import (
    daily_price_ingest,
    price_corrections_upsert,
    price_history_backfill,
)
from tickerloom.plans.ingest.sentiment import (
    daily_sentiment_ingest,
    sentiment_history_upsert,
)
from tickerloom.plans.inputs import read_features
from tickerloom.plans.quality.payloads import (
    validate_price_payloads,
    validate_sentiment_payloads,
)
from tickerloom.plans.quality.prices import quarantine_bad_bars
from tickerloom.sources.quarantine import get_quarantine_table
from tickerloom.sources.symbol_tables import LOADER_COLUMN_NAMES
from tickerloom.sources.warehouse import STORE_KEYS, Warehouse, scan_table

FIRST_RUN_DATE = day("2025-03-30")


def list_stored_files(folder):
    return sorted(Path(folder).rglob("*"))


@pytest.mark.parametrize("job", [daily_price_ingest, daily_sentiment_ingest])
def test_overlapping_runs_match_single_catch_up_run(spark, odd_dir, out_dir, job):
    second_run_date = FIRST_RUN_DATE + timedelta(1)
    assert (
        job(spark, odd_dir, out_dir, second_run_date, second_run_date)
        .select("date")
        .distinct()
        .count()
        == 1
    )
    job(spark, odd_dir, out_dir, last_run_date=second_run_date)
    assert_results_equal(
        job(spark, odd_dir, out_dir, first_run_date=second_run_date),
        run_expected_sql(odd_dir, job.__name__),
    )


def test_run_date_without_payloads_loads_no_rows(spark, odd_dir, out_dir):
    run_date = day("2025-01-01")
    assert daily_sentiment_ingest(spark, odd_dir, out_dir, run_date, run_date).isEmpty()
    assert list_stored_files(out_dir) == []
    assert daily_price_ingest(spark, odd_dir, out_dir, run_date, run_date).isEmpty()
    assert Warehouse(spark, out_dir).store("daily_prices").exists()


@pytest.mark.parametrize(
    ("job", "store", "writes_before"),
    [
        (daily_sentiment_ingest, "news_sentiment", 0),
        (monthly_macro_ingest, "macro_indicators", 0),
        (price_history_backfill, "daily_prices", 1),
        (price_corrections_upsert, "daily_prices", 1),
        (sentiment_history_upsert, "news_sentiment", 1),
    ],
)
def test_interrupted_load_resumes_and_rerun_writes_nothing(
    spark, odd_dir, out_dir, job, store, writes_before
):
    source_files = list_stored_files(odd_dir)
    with stopped_while_writing(store, after=writes_before):
        job(spark, odd_dir, out_dir)
    assert_results_equal(
        job(spark, odd_dir, out_dir), run_expected_sql(odd_dir, job.__name__)
    )
    output_files = list_stored_files(out_dir)
    job(spark, odd_dir, out_dir).collect()
    assert (list_stored_files(out_dir), list_stored_files(odd_dir)) == (
        output_files,
        source_files,
    )


@pytest.mark.parametrize("job", [price_corrections_upsert, price_history_backfill])
def test_rerun_after_source_change_matches_fresh_run(spark, tmp_path, out_dir, job):
    def build_price_row(row_id, date_text):
        return {
            "row_id": row_id,
            "symbol": "A",
            "date": day(date_text),
            "loaded_at": at(date_text),
        }

    fetched_prices = {"2025-03-27": 5, "2025-03-28": 6}
    append_input_rows(
        tmp_path,
        "price_payloads",
        [price_payload(1, "A", "2025-03-29T08:00", fetched_prices)],
    )
    data_dir = append_input_rows(
        tmp_path, "daily_prices", [build_price_row(10, "2025-03-25")]
    )
    first_result = rows(job(spark, data_dir, out_dir))
    append_input_rows(
        tmp_path,
        "daily_prices",
        [build_price_row(11, "2025-03-26"), build_price_row(12, "2025-03-27")],
    )
    assert (
        rows(job(spark, data_dir, out_dir))
        == rows(job(spark, data_dir))
        != first_result
    )


def test_resumed_daily_run_matches_uninterrupted_stores_and_ledger(
    spark, odd_dir, tmp_path
):
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "broken")
    expected = daily_ingest_run(spark, odd_dir, baseline_dir)
    with stopped_while_writing("ingest_ledger", after=1):
        daily_ingest_run(spark, odd_dir, resumed_dir, dates_per_step=3)
    with stopped_while_writing("daily_prices"):
        daily_ingest_run(spark, odd_dir, resumed_dir, dates_per_step=3)
    assert_results_equal(daily_ingest_run(spark, odd_dir, resumed_dir), expected)
    for name in STORE_KEYS:
        assert_results_equal(
            scan_table(spark, resumed_dir, name), scan_table(spark, baseline_dir, name)
        )
    panel = merge_market_panel(spark, resumed_dir)
    assert panel.count() == run_expected_sql(odd_dir, "daily_price_ingest").num_rows


def test_macro_load_runs_after_other_loads_for_same_date(spark, tmp_path, out_dir):
    fetched_at = "2025-04-01T08:00"
    append_input_rows(
        tmp_path,
        "price_payloads",
        [price_payload(1, "A", fetched_at, {"2025-03-31": 1})],
    )
    append_input_rows(tmp_path, "sentiment_payloads", [])
    data_dir = append_input_rows(
        tmp_path,
        "macro_payloads",
        [(1, "CPI", '{"data": [{"date": "2025-02-01"}]}', at(fetched_at))],
    )
    with stopped_while_writing("daily_prices"):
        daily_ingest_run(spark, data_dir, out_dir)
    assert not Warehouse(spark, out_dir).store("macro_indicators").exists()
    ledger = daily_ingest_run(spark, data_dir, out_dir)
    assert rows(ledger.select("feed", "rows_added")) == [("macro", 1), ("prices", 1)]


def test_late_arriving_payload_is_loaded(spark, tmp_path, out_dir):
    append_input_rows(tmp_path, "sentiment_payloads", [])
    data_dir = append_input_rows(tmp_path, "macro_payloads", [])
    for fetch_id, symbol in enumerate("AB"):
        payload = price_payload(fetch_id, symbol, "2025-04-02T08:00", {"2025-04-01": 1})
        append_input_rows(tmp_path, "price_payloads", [payload])
        ledger = daily_ingest_run(spark, data_dir, out_dir)
    assert rows(ledger) == [("prices", day("2025-04-02"), 2, 2)]


def test_macro_values_stored_as_plain_parquet_are_not_reloaded(spark, tmp_path):
    month = day("2025-02-01")
    fetched_at = at("2025-04-01")
    body = '{"data": [{"date": "2025-02-01", "value": "7"}]}'
    append_input_rows(
        tmp_path, "macro_indicators", [(1, month, 300.0, None, None, fetched_at)]
    )
    payload_rows = [(2, "CPI", body, fetched_at), (3, "UNEMPLOYMENT", body, fetched_at)]
    data_dir = append_input_rows(tmp_path, "macro_payloads", payload_rows)
    assert rows(monthly_macro_ingest(spark, data_dir, data_dir)) == [
        (month, 300, 7, None)
    ]
    assert scan_table(spark, data_dir, "macro_indicators").count() == 2


def test_fetched_record_supersedes_ticker_aliases_even_if_unchanged(
    spark, tmp_path, out_dir
):
    record_date = day("2025-03-28")
    loaded_at = at("2025-03-30")
    append_input_rows(
        tmp_path,
        "news_sentiment",
        [
            (900, "A.US", record_date, 1, "0.5", loaded_at),
            (901, "A", record_date, 2, "-1", loaded_at),
        ],
    )
    body = '{"A.US": [{"date": "2025-03-28", "count": 1, "normalized": 0.5}]}'
    merged = sentiment_history_upsert(
        spark,
        append_input_rows(tmp_path, "sentiment_payloads", [(5, 200, body, loaded_at)]),
        out_dir,
    )
    assert {row.action for row in merged.collect()} == {"unchanged"}
    assert rows(current_sentiment(scan_table(spark, out_dir, "news_sentiment"))) == [
        ("A", record_date, 0.5, 1)
    ]


@pytest.mark.parametrize(
    ("job", "landing", "reason"),
    [
        (validate_price_payloads, "price_payloads", "bad_feeds"),
        (validate_sentiment_payloads, "sentiment_payloads", "status"),
    ],
)
def test_rejected_payloads_are_quarantined_unchanged_without_duplicates(
    spark, odd_dir, out_dir, job, landing, reason
):
    job(spark, odd_dir, out_dir)
    report = job(spark, odd_dir, out_dir)
    failed = report.where("status IN ('invalid', 'http_error')").select(
        "fetch_id", reason
    )
    expected = scan_table(spark, odd_dir, landing).distinct().join(failed, "fetch_id")
    assert_results_equal(
        get_quarantine_table(Warehouse(spark, out_dir), landing).read(), expected
    )


def test_every_current_bar_is_either_clean_or_rejected(spark, odd_dir, out_dir):
    rejected = quarantine_bad_bars(spark, odd_dir, out_dir).select("row_id")
    clean = Warehouse(spark, out_dir).table("clean_bars").read().select("row_id")
    assert_results_equal(
        clean.union(rejected),
        run_expected_sql(odd_dir, "current_bars").select(["row_id"]),
    )


def test_in_place_compaction_sorts_by_date_and_preserves_features(
    spark, odd_dir, out_dir
):
    for name in ("daily_prices", "news_sentiment"):
        Warehouse(spark, out_dir).working_copy(name, odd_dir)
    compacted = compact_price_store(spark, out_dir, out_dir)
    assert scan_table(spark, out_dir, "daily_prices").count() == compacted.count()
    monthly_partitions = ds.dataset(
        sorted(urlparse(name).path for name in compacted.inputFiles())
    )
    prices_by_symbol = monthly_partitions.to_table().to_pandas().groupby("symbol")
    assert prices_by_symbol.date.is_monotonic_increasing.all()
    assert_results_equal(
        read_features(spark, out_dir), run_expected_sql(odd_dir, "build_model_features")
    )


def test_symbol_tables_use_loader_column_names(spark, odd_dir, out_dir):
    union_symbol_tables(spark, odd_dir, out_dir)
    symbol_df = spark.read.parquet(f"{out_dir}/symbol_tables/table=prices_A.B")
    assert symbol_df.columns == [
        "date",
        *LOADER_COLUMN_NAMES,
    ]
