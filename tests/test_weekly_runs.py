"""End-to-end tests for the jobs that produce weekly calls."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    day,
    append_input_rows,
    price_payload,
    stopped_while_writing,
)
from tests.compare import assert_results_equal, run_expected_sql, rows
from tickerloom.defaults import TRAIN_END, Fold
from tickerloom.plans.forecast.stored_models import (
    combine_weekly_calls,
    landing_to_weekly_calls,
    predict_latest_week,
)
from tickerloom.plans.forecast.weekly_run import (
    model_diagnostics_run,
    weekly_forecast_run,
)
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture
def stored(spark, out_dir):
    return lambda name: Warehouse(spark, out_dir).table(name).read().toPandas()


def vote(directions):
    return 1 if directions.sum() > 0 else -1


def test_calls_match_stored_predictions_and_mostly_match_ground_truth(
    spark, small_dir, out_dir, stored
):
    calls = (
        weekly_forecast_run(spark, small_dir, out_dir).toPandas().set_index("symbol")
    )
    features = (
        run_expected_sql(small_dir, "build_model_features")
        .to_pandas()
        .sort_values("date")
    )
    n_train = features[features.date <= TRAIN_END].groupby("symbol").size()
    weekly_directions = calls.predicted_weekly_direction
    assert sorted(calls.index) == sorted(n_train.index)
    daily_directions = stored("predictions").groupby("symbol").predicted_price_direction
    assert weekly_directions.to_dict() == daily_directions.agg(vote).to_dict()
    modelled_features = features[features.symbol.isin(n_train.index)]
    vote_input_dfs = (
        stored("predictions"),
        modelled_features.groupby("symbol").tail(7),
    )
    actual_keys, expected_keys = (
        sorted(zip(df.symbol, df.date, strict=True)) for df in vote_input_dfs
    )
    assert actual_keys == expected_keys
    assert set(calls.start_date) == {day("2025-03-31")}
    assert set(calls.end_date) == {day("2025-04-04")}
    true_votes = (
        features.groupby("symbol").tail(7).groupby("symbol").price_direction.agg(vote)
    )
    long_history_symbols = n_train.index[n_train >= 100]
    assert (
        weekly_directions[long_history_symbols] == true_votes[long_history_symbols]
    ).mean() >= 2 / 3


def test_interrupted_forecast_publishes_nothing_and_resumes_from_failed_stage(
    spark, odd_dir, out_dir
):
    with stopped_while_writing("predictions"):
        weekly_forecast_run(spark, odd_dir, out_dir)
    assert not Warehouse(spark, out_dir).table("weekly_calls").exists()
    assert_results_equal(
        weekly_forecast_run(spark, odd_dir, out_dir),
        weekly_forecast_run(spark, odd_dir),
    )
    assert not list(Path(out_dir).glob("*/snapshot=2"))


@pytest.mark.parametrize("job", [weekly_forecast_run, model_diagnostics_run])
def test_rerun_on_changed_input_matches_fresh_run(
    spark, tiny_dir, tmp_path, out_dir, job
):
    for name in ("news_sentiment", "macro_indicators"):
        append_input_rows(tmp_path, name, pq.read_table(f"{tiny_dir}/{name}.parquet"))
    for comparison in ("<", ">="):
        filters = [("symbol", comparison, "M")]
        prices = pq.read_table(f"{tiny_dir}/daily_prices.parquet", filters=filters)
        result = job(
            spark, append_input_rows(tmp_path, "daily_prices", prices), out_dir
        )
    assert_results_equal(result, job(spark, tiny_dir))


def test_changing_run_date_or_symbols_starts_new_run(spark, odd_dir, out_dir):
    weekly_forecast_run(spark, odd_dir, out_dir, symbols=["HOT"])
    calls = weekly_forecast_run(
        spark, odd_dir, out_dir, run_date=day("2025-03-31"), symbols=["A.B"]
    )
    assert rows(calls.select("symbol", "start_date")) == [("A.B", day("2025-04-07"))]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_diagnostics_summary_matches_stored_reports(
    spark, request, data, out_dir, stored
):
    summary = model_diagnostics_run(
        spark, request.getfixturevalue(data), out_dir
    ).collect()
    report_names = (
        "roc_points",
        "reliability",
        "fold_metrics",
        "tuned_metrics",
        "confusion_matrix",
    )
    reports = {name: stored(name).groupby("symbol") for name in report_names}
    assert len(summary) == (reports["roc_points"].youden_j.count() > 0).sum() > 0
    for row in summary:
        roc, reliability, folds, metrics, confusion = (
            report.get_group(row.symbol) for report in reports.values()
        )
        roc = roc.sort_values("threshold", ascending=False)
        best_point = roc[np.isclose(roc.youden_j, roc.youden_j.max())].iloc[0]
        assert row.threshold == best_point.threshold
        assert (row.tp, row.fp) == (
            best_point.true_positives,
            best_point.false_positives,
        )
        assert (row.tp + row.fn, row.fp + row.tn) == (
            row.n_up,
            row.n_down,
        ) and row.youden_j >= 0
        assert row.roc_auc == pytest.approx(
            np.trapezoid([0, *roc.recall], [0, *roc.fpr])
        )
        assert (
            reliability.n.sum()
            == metrics.n.item()
            == row.n_up + row.n_down
            >= folds.n.sum()
        )
        assert metrics.accuracy.item() == row.accuracy
        assert confusion.predicted_up.sum() == row.tp + row.fp


def test_diagnostics_support_folds_after_holdout_period(
    spark, tiny_dir, out_dir, stored
):
    march_fold = Fold(day("2025-03-07"), day("2025-03-14"))
    summary = model_diagnostics_run(
        spark, tiny_dir, out_dir, folds=[march_fold]
    ).toPandas()
    assert stored("fold_metrics").n.max() == 5
    assert (summary.n_up + summary.n_down).max() <= 21


def test_stored_predictions_include_both_class_probabilities(
    spark, odd_dir, out_dir, stored
):
    predict_latest_week(spark, odd_dir, out_dir)
    for row in stored("predictions").itertuples():
        prob_by_label = {
            entry["label"]: entry["prob"]
            for entry in row.predicted_price_direction_probs
        }
        assert prob_by_label == {1: row.prob_up, -1: 1 - row.prob_up}


def test_scoring_only_jobs_can_use_newly_trained_models(spark, odd_dir, out_dir):
    for name in ("daily_prices", "news_sentiment"):
        Warehouse(spark, out_dir).working_copy(name, odd_dir)
    calls = weekly_forecast_run(spark, odd_dir, out_dir)
    assert_results_equal(combine_weekly_calls(spark, out_dir), calls)


def test_new_calls_overwrite_published_calls(spark, odd_dir, out_dir, stored):
    combine_weekly_calls(spark, odd_dir, out_dir)
    combine_weekly_calls(spark, odd_dir, out_dir, run_date=day("2025-04-02"))
    assert set(stored("weekly_calls").start_date) == {day("2025-04-07")}


def test_landing_run_recovers_from_interrupted_writes(spark, odd_dir, out_dir, stored):
    with stopped_while_writing("daily_prices", after=1):
        landing_to_weekly_calls(spark, odd_dir, out_dir)
    with stopped_while_writing("weekly_calls"):
        landing_to_weekly_calls(spark, odd_dir, out_dir)
    tables = (
        "daily_prices",
        "news_sentiment",
        "rejected_price_payloads",
        "rejected_sentiment_payloads",
    )
    row_counts = [len(stored(name)) for name in tables]
    assert_results_equal(
        landing_to_weekly_calls(spark, odd_dir, out_dir),
        run_expected_sql(odd_dir, "landing_to_weekly_calls"),
    )
    assert [len(stored(name)) for name in tables] == row_counts


def test_replayed_landing_run_ignores_payloads_after_run_date(spark, tmp_path, out_dir):
    for name in ("daily_prices", "news_sentiment", "sentiment_payloads"):
        append_input_rows(tmp_path, name, [])
    term = {"feature": "close", "mean": 5.0, "scale": 1.0, "weight": 1.0}
    append_input_rows(
        tmp_path, "direction_models", [(1, "A", 0.0, [term], at("2025-01-05"))]
    )
    early_payload = price_payload(1, "A", "2025-03-30T08:00", {"2025-03-28": 1})
    late_payload = price_payload(
        2, "A", "2025-04-05T08:00", {"2025-03-28": 9, "2025-04-04": 9}
    )
    data_dir = append_input_rows(
        tmp_path, "price_payloads", [early_payload, late_payload]
    )

    def compute_weekly_call(run_date=None):
        row = landing_to_weekly_calls(spark, data_dir, out_dir, run_date).first()
        return row.direction_label, row.start_date, row.last_date

    expected_latest = ("up", day("2025-04-07"), day("2025-04-04"))
    assert compute_weekly_call() == expected_latest
    assert compute_weekly_call(day("2025-03-30")) == (
        "down",
        day("2025-03-31"),
        day("2025-03-28"),
    )
    assert Warehouse(spark, out_dir).store("daily_prices").read().count() == 2
