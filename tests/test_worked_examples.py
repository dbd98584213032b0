"""Job tests on inputs small enough to verify by hand."""

import json
import math

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    day,
    append_input_rows,
    price_payload,
    stopped_while_writing,
    weekdays,
)
from tests.compare import assert_results_equal, run_expected_sql, rows
from tickerloom.defaults import EVAL_END, TRAIN_END
from tickerloom.jobs import all_jobs
from tickerloom.sources.warehouse import scan_table

JOBS = all_jobs()
LOADED_AT = at("2025-03-01")

# Predicts up on each day that closes higher than the previous day, and down otherwise.
MOMENTUM_MODEL = (
    -0.5,
    [{"feature": "price_diff_1_day", "mean": 0.0, "scale": 1.0, "weight": 1.0}],
)


def make_close_rows(symbol, start_date, closes, **columns):
    dated_closes = zip(weekdays(start_date, len(closes)), closes, strict=True)
    common = {"row_id": 1, "symbol": symbol, "loaded_at": LOADED_AT, **columns}
    return [
        {"date": trade_date, "close": close, **common}
        for trade_date, close in dated_closes
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        for table, table_rows in {"news_sentiment": [], **tables}.items():
            append_input_rows(tmp_path, table, table_rows)
        return JOBS[name](spark, str(tmp_path))

    return run_job


def test_class_weights_balance_training_rows_only(run):
    split_df = run(
        "split_class_weights",
        daily_prices=make_close_rows("A", "2025-01-27", [5, 6, 6, 7, 1]),
    )
    actual = [tuple(row[2:]) for row in split_df.orderBy("date").collect()]
    assert actual == [(-1, True, 2), *[(1, True, 2 / 3)] * 3, (-1, False, None)]


def test_gaps_span_weekends_and_stop_at_last_symbol_date(run):
    a_rows = make_close_rows("A", "2025-01-01", [1] * 9)
    b_rows = make_close_rows("B", "2025-01-01", [1] * 7)
    gaps_df = run(
        "missing_trading_days", daily_prices=a_rows + [b_rows[n] for n in (1, 4, 6)]
    )
    assert rows(gaps_df) == [
        ("B", day("2025-01-03"), day("2025-01-06"), 2),
        ("B", day("2025-01-08"), day("2025-01-08"), 1),
    ]


def test_macro_point_in_time_excludes_future_releases_and_revisions(run):
    def make_payload(fetch_id, fetched_at, **values):
        data = [
            {"date": f"2024-{month[1:]}-01", "value": text}
            for month, text in values.items()
        ]
        return (fetch_id, "CPI", json.dumps({"data": data}), at(fetched_at))

    payloads = [
        make_payload(1, "2025-01-07T23:59", m11="300"),
        make_payload(2, "2025-01-09", m12=".", m11="301"),
        make_payload(3, "2025-01-10", m12="305", m11="302"),
    ]
    prices = make_close_rows("A", "2025-01-06", [1] * 5)
    macro_df = run("macro_point_in_time", daily_prices=prices, macro_payloads=payloads)
    actual = [row.consumer_price_index for row in macro_df.orderBy("date").collect()]
    assert actual == [None, 300, 300, 301, 305]


def test_logged_call_is_evaluated_against_last_close_of_next_week(run):
    scores = [
        (1, "A", day("2025-01-02"), 1, [(1, 0.9)], at("2025-01-05")),
        (2, "A", day("2025-01-03"), 1, [(1, 0.1)], at("2025-01-05")),
        (3, "A", day("2025-01-03"), 1, [(1, 0.5)], at("2025-01-05")),
        (4, "A", day("2025-01-10"), 1, [(1, 0.2)], at("2025-01-12")),
    ]
    prices = make_close_rows("A", "2025-01-03", [10, 20, 20, 20, 9, None])
    track_record_df = run(
        "weekly_call_track_record", daily_prices=prices, direction_scores=scores
    )
    actual = [tuple(row[4:]) for row in track_record_df.orderBy("run_date").collect()]
    assert actual == [(1, -1, False), (-1, None, None)]


def test_signals_are_evaluated_against_next_close(run):
    rates_df = run(
        "signal_hit_rates",
        daily_prices=make_close_rows("A", "2025-01-06", [1, 2, 3, 4, 3], rsi=80),
    )
    assert rows(rates_df.drop("symbol")) == [
        ("rsi_signal", 1, 4, 3, 0.75),
        ("trend_3_day", -1, 3, 0, 0),
        ("trend_3_day", 1, 1, 0, 0),
    ]


def test_outlier_close_causes_mismatch_with_vendor_moving_average(run):
    prices = make_close_rows(
        "A", "2025-01-06", [10] * 21 + [50], middle_band=10, sma=10
    )
    check_df = run("vendor_indicator_check", daily_prices=prices)
    assert rows(check_df) == [("A", "middle_band", 3, 1, 2), ("A", "sma", 0, 0, None)]


def test_restatements_include_only_changed_values(run):
    price_feed = '{"4. close": {"2025-01-06": 7, "2025-01-07": 8}}'
    other_values = {"2025-01-06": None, "2025-01-07": None}
    payload = price_payload(1, "A", "2025-01-08", other_values, price=price_feed)
    stored_prices = make_close_rows("A", "2025-01-06", [7, 9])
    restatements_df = run(
        "price_restatements", daily_prices=stored_prices, price_payloads=[payload]
    )
    assert rows(restatements_df) == [("A", day("2025-01-07"), "close", 9, 8)]


def test_backtest_scores_all_voting_days_with_model_as_of_each_sunday(
    spark, run, tmp_path
):
    prices = make_close_rows("A", "2025-01-06", [6, 7, 8, 9, 10] + [12] * 5 + [15] * 5)
    models = [
        (1, "A", *MOMENTUM_MODEL, at("2025-01-12")),
        (2, "A", -1.0, [], at("2025-01-19T06:00")),
    ]
    calls_df = run("weekly_call_backtest", daily_prices=prices, direction_models=models)
    assert [tuple(row[4:]) for row in calls_df.orderBy("run_date").collect()] == [
        (1, 1, 10, 12, 1, True),
        (2, -1, 12, 15, 1, False),
        (2, -1, 15, None, None, None),
    ]
    returns_df = JOBS["weekly_strategy_returns"](spark, str(tmp_path))
    first, second = returns_df.orderBy("run_date").collect()
    assert first[1:] == pytest.approx((1, 0, 1, 0.2, 0.2, 1.2, 1.2, 0))
    assert second[1:] == pytest.approx((0, 1, 0, -0.25, 0.25, 0.9, 1.5, 0.25))


def test_call_explanation_reports_feature_contributions(run):
    prices = make_close_rows("A", "2025-01-06", [5, 7, 8])
    models = [(3, "A", *MOMENTUM_MODEL, LOADED_AT)]
    explanation_df = run(
        "explain_weekly_calls", daily_prices=prices, direction_models=models
    )
    contributions = {row.feature: tuple(row[2:]) for row in explanation_df.collect()}
    assert contributions.pop("price_diff_1_day") == (3, 1, 1, -1)
    assert contributions.pop("intercept") == (3, 1, -0.5, 1)
    assert len(contributions) == 30 and set(contributions.values()) == {(3, 1, 0, 1)}


def test_promotion_is_idempotent_and_promotes_only_better_models(
    spark, odd_dir, out_dir, tmp_path
):
    def compute_holdout_losses(data_dir):
        scores = run_expected_sql(data_dir, "latest_model_scores").to_pandas()
        scores = scores[(scores.date > TRAIN_END) & (scores.date <= EVAL_END)]
        likelihood = scores.prob_up.where(
            scores.price_direction == 1, 1 - scores.prob_up
        ).clip(1e-15)
        return (-likelihood.map(math.log)).groupby(scores.symbol).mean()

    promote = JOBS["retrain_and_promote_models"]
    with stopped_while_writing("direction_models", after=1):
        promote(spark, odd_dir, out_dir)
    comparison_df = promote(spark, odd_dir, out_dir)
    assert_results_equal(promote(spark, odd_dir, out_dir), comparison_df)

    old_df, new_df = (
        scan_table(spark, folder, "direction_models") for folder in (odd_dir, out_dir)
    )
    max_version_id = max(row.version_id for row in old_df.collect())
    assert repr(rows(new_df.where(new_df.version_id <= max_version_id))) == repr(
        rows(old_df)
    )
    added = rows(
        new_df.where(new_df.version_id > max_version_id).select("version_id", "symbol")
    )
    assert added == rows(
        comparison_df.where("promoted").select("new_version_id", "symbol")
    )
    assert len(dict(added)) == len(added) > 0

    for name in ("daily_prices", "news_sentiment"):
        append_input_rows(tmp_path, name, pq.read_table(f"{odd_dir}/{name}.parquet"))
    losses_before = compute_holdout_losses(odd_dir)
    losses_after = compute_holdout_losses(
        append_input_rows(tmp_path, "direction_models", new_df.toArrow())
    )
    for row in comparison_df.collect():
        candidate = row.candidate_log_loss
        incumbent = row.incumbent_log_loss
        for loss, expected in (
            (incumbent, losses_before),
            (candidate if row.promoted else incumbent, losses_after),
        ):
            assert (loss is None) == (row.symbol not in expected)
            assert (loss or 0) == pytest.approx(expected.get(row.symbol, 0), rel=1e-3)
        assert row.promoted == (
            row.incumbent_version_id is None
            or bool(incumbent and candidate < incumbent)
        )
        assert row.promoted == (row.new_version_id is not None)
    assert promote(spark, str(tmp_path)).where("promoted").isEmpty()
