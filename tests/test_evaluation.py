"""Test metrics on hand-computed cases, and estimates and calibration against brute force."""

import numpy as np
import pytest

from tests.brute_force import area_under_roc, quantile_rank_error
from tests.builders import day, create_df
from tests.compare import assert_results_equal, connect_duckdb, run_expected_sql, rows
from tickerloom.defaults import EVAL_END, TRAIN_END, Fold
from tickerloom.operators import calibration, evaluation, ranking
from tickerloom.plans.evaluation.calibration import (
    approx_score_deciles,
    recalibrate_probabilities,
)
from tickerloom.plans.evaluation.metrics import approx_roc_auc
from tickerloom.plans.quality.stores import approx_feed_coverage
from tickerloom.plans.signals.market import approx_indicator_quantiles
from tickerloom.schemas import METRICS

SCORED_SCHEMA = "symbol string, date date, prob_up double, actual int"
EXAMPLE_PREDICTIONS = [(0.9, 1), (0.8, 1), (0.7, -1), (0.6, 1), (0.6, -1), (0.2, -1)]


def create_scored_df(spark, pairs):
    return create_df(
        spark, SCORED_SCHEMA, [("A", day("2025-02-03"), *pair) for pair in pairs]
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_metrics_match_hand_computed_values(spark):
    metrics = (
        evaluation.evaluate_models(create_scored_df(spark, EXAMPLE_PREDICTIONS))
        .select(*METRICS)
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (0.6, 1, 2 / 3, 0.75, 0.530456, 5 / 6), abs=1e-6
    )


def test_best_threshold_matches_hand_computed_values(spark):
    scores = create_scored_df(spark, EXAMPLE_PREDICTIONS)
    best_threshold = evaluation.select_best_threshold(evaluation.roc_points(scores))
    assert tuple(
        best_threshold.select("threshold", "youden_j").first()
    ) == pytest.approx((0.8, 2 / 3))
    assert rows(evaluation.confusion_matrix(best_threshold)) == [
        ("A", -1, 0.8, 3, 0),
        ("A", 1, 0.8, 1, 2),
    ]
    threshold_metrics = evaluation.evaluate_at_threshold(scores, best_threshold)
    assert_results_equal(
        threshold_metrics, best_threshold.select(*threshold_metrics.columns)
    )


def test_exact_tie_selects_highest_threshold(spark):
    # In double precision, 1 - 2/3 exceeds 1/3 - 0, so rounding error could break the tie.
    alternating = [(0.9, 1), (0.8, -1), (0.7, 1), (0.6, -1), (0.5, 1), (0.4, -1)]
    points = evaluation.roc_points(create_scored_df(spark, alternating))
    assert evaluation.select_best_threshold(points).first().threshold == 0.9


def test_single_class_has_no_auc_or_threshold(spark):
    scores = create_scored_df(spark, [(0.0, 1), (0.4, 1)])
    metrics = evaluation.evaluate_models(scores).first()
    assert (metrics.roc_auc, metrics.precision, metrics.recall) == (None, None, 0)
    assert metrics.log_loss == pytest.approx(-np.log([1e-15, 0.4]).mean())
    assert evaluation.select_best_threshold(evaluation.roc_points(scores)).isEmpty()


def test_overlapping_folds_each_include_shared_date(spark):
    folds = [
        Fold(day("2025-02-01"), day("2025-02-03")),
        Fold(day("2025-02-02"), day("2025-02-09")),
    ]
    folds.append(Fold(day("2025-02-03"), day("2025-02-09")))
    fold_metrics = evaluation.rolling_evaluation(
        create_scored_df(spark, EXAMPLE_PREDICTIONS), folds, 0.75
    )
    assert rows(fold_metrics.select("train_end", "accuracy")) == [
        (fold.train_end, 5 / 6) for fold in folds[:2]
    ]
    with pytest.raises(ValueError, match="must end after"):
        Fold(day("2025-02-03"), day("2025-02-03"))


def test_quantile_bins_have_interpolated_edges(spark):
    binned = calibration.assign_quantile_bins(
        create_scored_df(spark, [(n / 20, 1) for n in range(1, 14)])
    )
    bins = [row.bin for row in binned.orderBy("prob_up").collect()]
    assert bins == [0, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9, 9]


@pytest.mark.parametrize(("centre", "spread"), [(0, 1e-6), (0, 8.0), (0.85, 1e-6)])
def test_quantile_slices_preserve_order_and_balance_clustered_scores(
    spark, centre, spread
):
    log_odds = np.random.default_rng(1).normal(centre, spread, 20_000)
    values = sorted(
        {-np.inf, 0.0, 5e-324, 0.5, 1.0, *(1 / (1 + np.exp(-log_odds))).tolist()}
    )
    sliced_df = ranking.quantile_slices(
        create_df(spark, "prob_up double", zip(values)), "prob_up"
    )
    slices = sliced_df.toPandas().sort_values("prob_up")["slice"]
    assert slices.is_monotonic_increasing and slices.nunique() == 16
    assert slices.value_counts().max() <= 1.5 * len(values) / 16


def test_one_million_clustered_scores_are_ranked_exactly(spark):
    scores = spark.range(10**6).selectExpr(
        "0.7D + id * 1e-11 AS prob_up", "if(id % 2 = 1, 1, -1) AS actual"
    )
    points = evaluation.roc_points(scores, keys=())
    expected_rank_sql = "1000000 - round((threshold - 0.7D) / 1e-11)"
    assert (
        points.where(f"tp + fp = {expected_rank_sql} AND tp - fp IN (0, 1)").count()
        == 10**6
    )
    auc = evaluation.evaluate_models(scores, keys=()).first().roc_auc
    assert auc == pytest.approx(0.500001, abs=1e-12)


@pytest.mark.parametrize("spread", [1e-9, 1.0, 40.0])
def test_approx_auc_is_within_error_bound_for_tied_or_clustered_scores(spark, spread):
    rng = np.random.default_rng(2)
    actual = rng.choice([1, -1], 60_000)
    prob_up = 1 / (1 + np.exp(-spread * (rng.normal(size=len(actual)) + actual / 2)))
    prob_up[::3] = 0.5
    scores = create_scored_df(
        spark, zip(prob_up.tolist(), actual.tolist(), strict=True)
    )
    estimate = evaluation.estimate_roc_auc(scores, ["symbol"]).first()
    assert estimate.n_up == (actual == 1).sum()
    assert estimate.roc_auc == pytest.approx(area_under_roc(actual, prob_up), abs=0.002)


def test_approx_auc_per_run_is_within_error_bound(spark, data_dir):
    runs = run_expected_sql(data_dir, "usable_scores").to_pandas().groupby("run_date")
    estimates = approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == runs.ngroups
    for estimate in estimates:
        run = runs.get_group(estimate.run_date)
        assert estimate.n_up == (run.actual == 1).sum()
        assert estimate.n_down == (run.actual == -1).sum()
        assert estimate.roc_auc == pytest.approx(
            area_under_roc(run.actual, run.prob_up), abs=0.002
        )


def test_approx_deciles_are_within_rank_error_bound(spark, data_dir):
    scores_by_symbol = (
        run_expected_sql(data_dir, "usable_scores")
        .to_pandas()
        .groupby("symbol")
        .prob_up
    )
    deciles = approx_score_deciles(spark, data_dir).orderBy("decile").toPandas()
    assert len(deciles) == 9 * scores_by_symbol.ngroups
    assert deciles.groupby("symbol").edge.is_monotonic_increasing.all()
    for row in deciles.itertuples():
        values = scores_by_symbol.get_group(row.symbol)
        assert row.n == len(values)
        assert (
            quantile_rank_error(values, row.edge, row.decile / 10) <= 0.01 * row.n + 1
        )


def test_approx_daily_quantiles_are_within_rank_error_bound(spark, data_dir):
    inputs = run_expected_sql(data_dir, "model_input_values").to_pandas().dropna()
    indicator_values = inputs[
        inputs.feature.isin(["volume", "rsi", "band_position", "relative_volatility"])
    ]
    groups = dict(iter(indicator_values.groupby(["date", "feature"]).value))
    quantiles = approx_indicator_quantiles(spark, data_dir).collect()
    assert len(quantiles) == len(groups)
    for row in quantiles:
        values = groups[row.date, row.measure]
        assert row.n == len(values) and row.p05 <= row.p50 <= row.p95
        for probability, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (
                quantile_rank_error(values, estimate, probability) <= 0.01 * row.n + 1
            )


def test_approx_feed_coverage_is_close_to_exact_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT feed, date_trunc('month', date)::DATE, count(*), count(DISTINCT name),
               count(DISTINCT (name, date))
        FROM (SELECT 'prices' AS feed, symbol AS name, date FROM daily_prices
              UNION ALL SELECT 'sentiment', ticker, date FROM news_sentiment WHERE date IS NOT NULL)
        GROUP BY ALL
        """)
    estimated = rows(approx_feed_coverage(spark, data_dir))
    for actual, expected in zip(estimated, rows(exact.to_arrow_table()), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_isotonic_calibration_pools_adjacent_violators(spark):
    calibration_maps = calibration.fit_calibration(
        create_scored_df(spark, EXAMPLE_PREDICTIONS)
    )
    new_scores = create_scored_df(
        spark, [(value, 1) for value in (0.0, 0.6, 0.75, 0.8, 1.0)]
    )
    calibrated = (
        calibration.apply_calibration(new_scores, calibration_maps)
        .orderBy("prob_up")
        .collect()
    )
    assert [row.calibrated_prob for row in calibrated] == [0, 1 / 3, 1 / 3, 1, 1]


@pytest.mark.parametrize("highest", [0.5000005, 1.0])
def test_clustered_separable_scores_are_calibrated_exactly(spark, highest):
    scores = create_scored_df(
        spark, [(highest - n * 1e-8, 1 if n < 50 else -1) for n in range(100)]
    )
    calibrated = calibration.apply_calibration(
        scores, calibration.fit_calibration(scores)
    )
    assert rows(calibrated.groupBy("actual", "calibrated_prob").count()) == [
        (-1, 0, 50),
        (1, 1, 50),
    ]


def test_per_slice_pooling_matches_exact_isotonic_fit(spark):
    prob_up = np.linspace(0, 1, 120)
    is_up = np.random.default_rng(3).random(len(prob_up)) < prob_up
    scores = create_scored_df(
        spark, zip(prob_up.tolist(), np.where(is_up, 1, -1).tolist(), strict=True)
    )
    calibrated = calibration.apply_calibration(
        scores, calibration.fit_calibration(scores)
    )
    prefix_sums = np.cumsum([0, *is_up])
    bounds = range(len(prob_up) + 1)
    expected = [
        max(
            min((prefix_sums[b] - prefix_sums[a]) / (b - a) for b in bounds[n + 1 :])
            for a in bounds[: n + 1]
        )
        for n in range(len(prob_up))
    ]
    assert calibrated.orderBy(
        "prob_up"
    ).toPandas().calibrated_prob.tolist() == pytest.approx(expected)


def test_recalibration_is_monotonic_and_beats_both_baselines(spark, data_dir):
    result = recalibrate_probabilities(spark, data_dir).orderBy("prob_up").toPandas()
    scores = run_expected_sql(data_dir, "usable_scores").to_pandas()
    eligible_symbols = run_expected_sql(data_dir, "best_thresholds")[
        "symbol"
    ].to_pylist()
    assert sorted(result.score_id) == sorted(
        scores[scores.symbol.isin(eligible_symbols)].score_id
    )
    assert result.calibrated_prob.between(0, 1).all()
    assert result.groupby("symbol").calibrated_prob.is_monotonic_increasing.all()

    calibration_set = result[(result.date > TRAIN_END) & (result.date <= EVAL_END)]
    is_up = (calibration_set.actual == 1).astype(float)
    base_rate = is_up.groupby(calibration_set.symbol).transform("mean")
    predictions = (calibration_set.calibrated_prob, calibration_set.prob_up, base_rate)
    brier_scores = [((prediction - is_up) ** 2).mean() for prediction in predictions]
    assert calibration_set.calibrated_prob.mean() == pytest.approx(is_up.mean())
    assert brier_scores[0] < min(brier_scores[1:])
