"""Test that streams update incrementally and converge regardless of arrival order or batching."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    create_df,
    append_input_rows,
    price_payload,
    stopped_while_writing,
    weekdays,
)
from tests.compare import assert_results_equal, run_expected_sql, rows
from tickerloom.jobs import all_jobs
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.ingest import stream_price_ingest, stream_sentiment_ingest
from tickerloom.streaming.panel import stream_live_predictions
from tickerloom.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob
from tickerloom.streaming.scores import stream_weekly_vote
from tickerloom.streaming.series import stream_indicator_state, stream_window_features

# Stream name -> (streaming source tables, static lookup tables, last table written).
STREAMS = {
    "stream_price_ingest": (["price_payloads"], [], "daily_prices"),
    "stream_sentiment_ingest": (["sentiment_payloads"], [], "news_sentiment"),
    "stream_macro_ingest": (["macro_payloads"], [], "macro_vintages"),
    "stream_market_panel": (
        ["daily_prices", "news_sentiment"],
        ["macro_indicators"],
        "live_panel",
    ),
    "stream_live_predictions": (
        ["daily_prices", "news_sentiment"],
        ["direction_models"],
        "live_predictions",
    ),
    "stream_window_features": (["daily_prices"], ["news_sentiment"], "window_features"),
    "stream_indicator_state": (["price_bars"], [], "indicator_state"),
    "stream_weekly_accuracy": (["direction_scores"], [], "weekly_accuracy"),
    "stream_weekly_vote": (["direction_scores"], [], "standing_calls"),
}
DAYS = weekdays("2024-01-01", 301)
LOADED_AT = at("2025-03-01")


def price(row_id, symbol, day_index, close):
    values = {"high": close, "low": close, "close": close}
    return {
        "row_id": row_id,
        "symbol": symbol,
        "date": DAYS[day_index],
        "loaded_at": LOADED_AT,
        **values,
    }


def make_price_histories(*symbols):
    return [
        price(n, symbol, n, 40.0 + n * 7 % 11) for symbol in symbols for n in range(300)
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_order_batching_duplicates_and_restart(
    spark, odd_dir, tmp_path, out_dir, name
):
    source_tables, static_tables, final_sink = STREAMS[name]
    job, data_dir = all_jobs()[name], str(tmp_path)
    for table in static_tables:
        append_input_rows(tmp_path, table, pq.read_table(f"{odd_dir}/{table}.parquet"))

    def append_shuffled_slice(start_fraction, end_fraction):
        for table in source_tables:
            all_rows = pq.read_table(f"{odd_dir}/{table}.parquet")
            permutation = np.random.default_rng(4).permutation(len(all_rows))
            indices = permutation[
                int(start_fraction * len(all_rows)) : int(end_fraction * len(all_rows))
            ]
            append_input_rows(tmp_path, table, all_rows.take(indices))

    append_shuffled_slice(0.0, 0.4)
    append_shuffled_slice(0.3, 0.7)
    with stopped_while_writing(final_sink, after=1):
        job(spark, data_dir, out_dir, TriggerConfig(files_per_batch=1))
    append_shuffled_slice(0.6, 1.0)
    assert_results_equal(job(spark, data_dir, out_dir), run_expected_sql(odd_dir, name))
    has_state_store = any(Path(out_dir).glob("checkpoints/*/state"))
    assert has_state_store == (name == "stream_macro_ingest")


@pytest.mark.parametrize("name", ["stream_indicator_state", "stream_live_predictions"])
def test_long_histories_update_incrementally_in_arrival_order(
    spark, small_dir, tmp_path, out_dir, name
):
    source_tables, static_tables, _ = STREAMS[name]
    for table in static_tables:
        append_input_rows(
            tmp_path, table, pq.read_table(f"{small_dir}/{table}.parquet")
        )
    for start, end in pairwise(
        map(at, ["2000-01-01", "2025-03-10", "2025-03-20", "2030-01-01"])
    ):
        filters = [("loaded_at", ">=", start), ("loaded_at", "<", end)]
        for table in source_tables:
            append_input_rows(
                tmp_path,
                table,
                pq.read_table(f"{small_dir}/{table}.parquet", filters=filters),
            )
        result = all_jobs()[name](spark, str(tmp_path), out_dir)
    assert_results_equal(result, run_expected_sql(small_dir, name))


def test_correction_recomputes_only_affected_rows(spark, tmp_path, out_dir):
    append_input_rows(tmp_path, "news_sentiment", [])
    stream_window_features(
        spark,
        append_input_rows(
            tmp_path, "daily_prices", make_price_histories("NEW", "ALSO", "OLD", "SAME")
        ),
        out_dir,
    )
    incoming_rows = [
        price(1000, "NEW", 300, 1.0),
        price(1001, "ALSO", 300, 1.0),
        price(1002, "OLD", 40, None),
    ]
    data_dir = append_input_rows(tmp_path, "daily_prices", incoming_rows)
    assert_results_equal(
        stream_window_features(spark, data_dir, out_dir),
        run_expected_sql(data_dir, "stream_window_features"),
    )
    recomputed_df = (
        Warehouse(spark, out_dir)
        .table("window_features")
        .versions()
        .filter("batch > 0")
    )
    assert dict(recomputed_df.groupBy("symbol").count().collect()) == {
        "NEW": 1,
        "ALSO": 1,
        "OLD": 30,
    }


def test_retracted_sentiment_falls_back_to_much_older_score(spark, tmp_path, out_dir):
    term = {"feature": "sentiment_score", "mean": 0.0, "scale": 1.0, "weight": 1.0}
    append_input_rows(tmp_path, "direction_models", [(1, "A", 0.0, [term], LOADED_AT)])
    append_input_rows(tmp_path, "daily_prices", make_price_histories("A"))
    news = [
        (1, "A.US", DAYS[3], 1, "-1", LOADED_AT),
        (2, "A.US", DAYS[298], 1, "1", LOADED_AT),
    ]
    data_dir = append_input_rows(tmp_path, "news_sentiment", news)
    assert (
        stream_live_predictions(spark, data_dir, out_dir)
        .first()
        .predicted_price_direction
        == 1
    )
    append_input_rows(
        tmp_path, "news_sentiment", [(3, "A.US", DAYS[298], 1, "n/a", LOADED_AT)]
    )
    prediction = stream_live_predictions(spark, data_dir, out_dir).first()
    assert prediction.prob_up == pytest.approx(1 / (1 + np.e))


def test_symbol_is_removed_when_no_valid_bars_remain(spark, tmp_path, out_dir):
    data_dir = append_input_rows(
        tmp_path,
        "price_bars",
        [price(1, "A", 0, 5.0), price(2, "B", 0, 5.0), price(3, "B", 1, 6.0)],
    )
    assert stream_indicator_state(spark, data_dir, out_dir).count() == 2
    append_input_rows(
        tmp_path, "price_bars", [price(4, "A", 0, None), price(5, "B", 1, None)]
    )
    state = stream_indicator_state(spark, data_dir, out_dir).collect()
    assert [row[:4] for row in state] == [("B", 1, DAYS[0], 5.0)]


def test_stream_can_consume_output_of_another_stream(spark, odd_dir, out_dir):
    ingested_df = stream_price_ingest(spark, odd_dir, out_dir).select(
        "symbol", "date", "close"
    )
    assert_results_equal(
        stream_window_features(spark, out_dir, out_dir).select(*ingested_df.columns),
        ingested_df,
    )


def test_consumer_skips_uncommitted_writes_and_gets_no_duplicates_after_compaction(
    spark, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    store = warehouse.store("daily_prices")

    def append(symbol):
        store.append(create_df(spark, store.schema, [price(1, symbol, 0, 1.0)]))

    def consume_symbols(consumer_name):
        consumed = []
        job = StreamJob(consumer_name, out_dir, warehouse, CATCH_UP_TRIGGER)
        job.run(
            job.read("daily_prices"),
            lambda batch: consumed.extend(rows(batch.select("symbol"))),
        )
        return "".join(symbol for (symbol,) in consumed)

    append("A")
    with stopped_while_writing("daily_prices"):
        append("X")
    append("B")
    assert consume_symbols("early") == "AB"

    store.compact(store.resolve)
    for folder in store.superseded():
        shutil.rmtree(folder)
    append("C")
    assert (
        consume_symbols("early"),
        consume_symbols("late"),
        consume_symbols("late"),
    ) == ("C", "ABC", "")


def test_restatement_overrides_migrated_row_with_higher_id(spark, tmp_path):
    iso_date = DAYS[0].isoformat()
    append_input_rows(
        tmp_path, "daily_prices", [price(900, "A", 0, 1.0), price(901, "B", 0, 1.0)]
    )
    root = append_input_rows(
        tmp_path, "news_sentiment", [(900, "A.US", DAYS[0], 1, "0.1", LOADED_AT)]
    )
    for fetch_id, value in ((5, 2), (4, 3)):
        payload = price_payload(fetch_id, "A", "2025-04-01", {iso_date: value})
        append_input_rows(tmp_path, "price_payloads", [payload])
        body = f'{{"A.US": [{{"date": "{iso_date}", "count": {value}}}]}}'
        append_input_rows(
            tmp_path, "sentiment_payloads", [(fetch_id, 200, body, LOADED_AT)]
        )
        prices = stream_price_ingest(spark, root, root).select(
            "symbol", "close", "fetch_id"
        )
        news = stream_sentiment_ingest(spark, root, root).select(
            "news_count", "fetch_id"
        )
        assert (rows(prices), rows(news)) == ([("A", 2, 5), ("B", 1, None)], [(2, 5)])


def test_running_stream_picks_up_files_with_old_timestamps(spark, tmp_path, out_dir):
    def make_score_row(score_id, symbol):
        return (score_id, symbol, DAYS[0], 1, [(1, 0.9)], LOADED_AT)

    def wait_for_calls(count):
        calls = Warehouse(spark, out_dir).table("standing_calls", "symbol string")
        deadline = time.monotonic() + 120
        while calls.read().count() < count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    data_dir = append_input_rows(
        tmp_path / "live", "direction_scores", [make_score_row(1, "A")]
    )
    append_input_rows(
        tmp_path / "archive", "direction_scores", [make_score_row(2, "B")]
    )
    archived_file = next((tmp_path / "archive").rglob("part-*"))
    os.utime(archived_file, (LOADED_AT.timestamp(), LOADED_AT.timestamp()))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_weekly_vote,
            spark,
            data_dir,
            out_dir,
            TriggerConfig(interval="1 second"),
        )
        try:
            wait_for_calls(1)
            os.link(
                archived_file, f"{data_dir}/direction_scores.parquet/restored.parquet"
            )
            wait_for_calls(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 2
