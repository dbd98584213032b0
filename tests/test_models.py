"""Validate trained models against a reference solver, MLlib and holdout data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tests.brute_force import (
    area_under_roc,
    balanced_log_loss,
    fit_logistic,
    fit_adaptive_logistic,
    log_losses,
    predict_probabilities,
)
from tests.builders import at, day, append_input_rows, weekdays
from tests.compare import assert_results_equal, run_expected_sql
from tickerloom.defaults import (
    EVAL_END,
    FOLD_THRESHOLD,
    PENALTY,
    TRAIN_END,
    WEEKLY_FOLDS,
)
from tickerloom.operators import logistic, training
from tickerloom.plans.inputs import read_features
from tickerloom.plans.models.experiments import (
    INPUT_SETS,
    feed_ablation,
    penalty_search,
    walk_forward_refit,
)
from tickerloom.plans.models.training import (
    evaluate_direction_models,
    evaluate_next_day_models,
    fit_models,
    pooled_direction_model,
    train_direction_models,
    train_next_day_models,
)
from tickerloom.schemas import LABEL, MACRO_VALUES, MODEL_INPUTS
from tickerloom.sources.warehouse import Warehouse

INPUTS = list(MODEL_INPUTS)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def features(data_dir):
    """Return DuckDB feature rows with macro values, next-day labels and a training split flag."""
    join_keys = ["symbol", "date"]
    df = (
        run_expected_sql(data_dir, "build_model_features")
        .to_pandas()
        .sort_values(join_keys)
    )
    labels = run_expected_sql(data_dir, "forward_direction_labels").to_pandas()
    df = df.merge(labels[[*join_keys, "next_day_direction"]])
    df = df.merge(
        run_expected_sql(data_dir, "macro_asof_join").to_pandas()[
            [*join_keys, *MACRO_VALUES]
        ]
    )
    next_date = df.groupby("symbol").date.shift(-1, fill_value=day("2999-01-01"))
    return df.assign(trains=df.next_day_direction.notna() & (next_date <= TRAIN_END))


def between(df: pd.DataFrame, start_exclusive, end_inclusive) -> pd.DataFrame:
    return df[(df.date > start_exclusive) & (df.date <= end_inclusive)]


def test_solver_matches_mllib(spark):
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(300, 4))
    is_up = inputs[:, 0] - inputs[:, 1] + rng.normal(size=300) > 0.8
    fit = logistic.fit(inputs, is_up, PENALTY)
    train_df = pd.DataFrame(
        {"inputs": fit.scaling.design(inputs)[:, 1:].tolist(), "label": is_up * 1.0}
    )
    train_df["weight"] = np.where(is_up, 1 / is_up.sum(), 1 / (~is_up).sum())
    estimator = LogisticRegression(
        regParam=PENALTY, standardization=False, weightCol="weight", tol=1e-12
    )
    model = estimator.fit(
        spark.createDataFrame(train_df).withColumn(
            "features", array_to_vector("inputs")
        )
    )
    assert fit.coefficients == pytest.approx(
        [model.intercept, *model.coefficients], abs=1e-5
    )


def test_solver_converges_from_poor_initialization():
    inputs = np.linspace(-1, 1, 40)[:, None]
    optimal_fit = logistic.fit(inputs, inputs[:, 0] > 0, 0.001)
    reversed_model = logistic.LogisticFit(
        optimal_fit.scaling, np.array([8.0, -30.0]), 0.0
    )
    warm_start_fit = logistic.fit(inputs, inputs[:, 0] > 0, 0.001, start=reversed_model)
    assert warm_start_fit.coefficients == pytest.approx(
        optimal_fit.coefficients, abs=1e-5
    )


def test_extreme_inputs_produce_finite_model():
    rng = np.random.default_rng(5)
    for n_rows in [2, 3, 20, 200] * 25:
        inputs = rng.standard_cauchy((n_rows, 31)) * 10.0 ** rng.integers(-10, 12, 31)
        inputs[:, 1:10] = inputs[:, :1]
        inputs[rng.random(inputs.shape) < 0.2] = np.nan
        inputs[0, -1] = 1e300
        is_up = np.append([True, False], inputs[2:, 0] > 0)
        with np.errstate(over="ignore"):
            initial_fit = logistic.fit(inputs, is_up, 0.001)
            model = logistic.refit_adaptively(initial_fit, inputs, is_up, 0.001).as_row(
                INPUTS
            )
        params = [
            term[field]
            for term in model["terms"]
            for field in ("mean", "scale", "weight")
        ]
        assert np.isfinite([model["intercept"], model["train_log_loss"], *params]).all()


def test_per_symbol_models_match_reference_solver(spark, data_dir, features):
    train_by_symbol = features[features.date <= TRAIN_END].groupby("symbol")
    models = train_direction_models(spark, data_dir).collect()
    assert sorted(model.symbol for model in models) == sorted(train_by_symbol.groups)
    for model in models:
        train = train_by_symbol.get_group(model.symbol)
        prob_up = predict_probabilities(model, train)
        assert (model.n_train, model.n_up) == (len(train), (train[LABEL] == 1).sum())
        if train[LABEL].nunique() == 1:
            assert (model.status, model.train_log_loss) == ("one_class", None)
            assert (np.where(prob_up >= 0.5, 1, -1) == train[LABEL]).all()
        else:
            assert model.status == "trained" and all(
                term.scale > 0 for term in model.terms
            )
            reference_model = fit_adaptive_logistic(
                train[INPUTS], train[LABEL], PENALTY
            )
            assert prob_up == pytest.approx(
                predict_probabilities(reference_model, train), abs=1e-5
            )
            assert model.train_log_loss == pytest.approx(
                balanced_log_loss(train[LABEL], prob_up)
            )
            assert model.train_log_loss <= math.log(2)


def test_later_rows_and_other_symbols_do_not_affect_a_model(spark, tiny_dir):
    models = train_direction_models(spark, tiny_dir)
    symbol = models.orderBy(models.n_train.desc()).first().symbol
    isolated_model = fit_models(
        read_features(spark, tiny_dir).where(f"symbol = '{symbol}'"), TRAIN_END
    )
    assert_results_equal(
        isolated_model.select(*models.columns), models.where(models.symbol == symbol)
    )


def test_training_rejects_zero_penalty(spark, tiny_dir):
    with pytest.raises(ValueError, match="positive"):
        training.train_direction_models(read_features(spark, tiny_dir), penalty=0)


def test_evaluation_metrics_match_stored_models(spark, data_dir, features, out_dir):
    evaluation_df = evaluate_direction_models(
        spark, data_dir, out_dir, now=at("2025-03-30")
    )
    report = evaluation_df.toArrow().to_pylist()
    models_df = Warehouse(spark, out_dir).table("direction_models").read()
    models = {row.symbol: row for row in models_df.collect()}
    holdout = between(
        features[features.symbol.isin(models)], TRAIN_END, EVAL_END
    ).groupby("symbol")
    assert len({row["model_id"] for row in report}) == len(report) == holdout.ngroups
    for row in report:
        symbol_df = holdout.get_group(row["symbol"])
        prob_up = predict_probabilities(models[row["symbol"]], symbol_df)
        assert (row["evaluation_time"], row["n"]) == (at("2025-03-30"), len(symbol_df))
        assert row["accuracy"] == pytest.approx(
            (np.where(prob_up >= 0.5, 1, -1) == symbol_df[LABEL]).mean()
        )
        assert row["log_loss"] == pytest.approx(
            log_losses(symbol_df[LABEL], prob_up).mean()
        )
        assert row["roc_auc"] == pytest.approx(
            area_under_roc(symbol_df[LABEL], prob_up)
        )


def test_models_generalize_to_holdout_data(spark, small_dir):
    assert (
        train_direction_models(spark, small_dir).toPandas().train_log_loss.median()
        < 0.4
    )
    holdout = evaluate_direction_models(spark, small_dir).toPandas()
    assert holdout.roc_auc.median() > 0.8 and holdout.accuracy.mean() > 0.95
    refits = walk_forward_refit(spark, small_dir).where("n_train >= 100")
    assert refits.toPandas().accuracy.mean() > 0.75


def test_next_day_models_fit_training_data(spark, small_dir):
    train = train_next_day_models(spark, small_dir).where("is_training_data").toPandas()
    aucs = [
        area_under_roc(group.next_direction, group.prob_up)
        for _, group in train.groupby("symbol")
    ]
    assert np.median(aucs) > 0.6


def test_walk_forward_folds_train_only_on_prior_data(spark, data_dir, features):
    expected = {}
    for symbol, symbol_df in features.groupby("symbol"):
        for fold in WEEKLY_FOLDS:
            train = symbol_df[symbol_df.date <= fold.train_end]
            test = between(symbol_df, fold.train_end, fold.test_end)
            if train[LABEL].nunique() == 2 and len(test):
                prob_up = predict_probabilities(
                    fit_adaptive_logistic(train[INPUTS], train[LABEL], PENALTY), test
                )
                accuracy = (
                    np.where(prob_up >= FOLD_THRESHOLD, 1, -1) == test[LABEL]
                ).mean()
                metrics = (
                    len(train),
                    len(test),
                    accuracy,
                    area_under_roc(test[LABEL], prob_up),
                )
                expected[symbol, fold.train_end, fold.test_end] = pytest.approx(metrics)
    assert {
        row[:3]: row[3:] for row in walk_forward_refit(spark, data_dir).collect()
    } == expected


def test_penalty_search_matches_reference_losses_and_flags_best(
    spark, data_dir, features
):
    results = penalty_search(spark, data_dir).toPandas().groupby("symbol")
    n_compared = 0
    for symbol, symbol_df in features.groupby("symbol"):
        train = symbol_df[symbol_df.date <= TRAIN_END]
        holdout = between(symbol_df, TRAIN_END, EVAL_END)
        if train[LABEL].nunique() < 2 or holdout.empty:
            continue
        n_compared += 1
        trials = results.get_group(symbol).sort_values(
            ["holdout_log_loss", "penalty"], ascending=[True, False]
        )
        assert trials.is_best.tolist() == [True, False, False, False]
        for row in trials.itertuples():
            model = fit_logistic(train[INPUTS], train[LABEL], row.penalty)
            true_class_probs = predict_probabilities(model, holdout, of=holdout[LABEL])
            losses = (
                balanced_log_loss(train[LABEL], predict_probabilities(model, train)),
                -np.log(np.maximum(true_class_probs, 1e-15)).mean(),
            )
            assert (row.train_log_loss, row.holdout_log_loss) == pytest.approx(
                losses, abs=1e-3
            )
    assert n_compared == results.ngroups


def test_next_day_models_have_no_lookahead_leakage(spark, data_dir, features):
    scored = (
        train_next_day_models(spark, data_dir)
        .orderBy("date")
        .toPandas()
        .groupby("symbol")
    )
    class_counts = (
        features[features.trains].groupby("symbol").next_day_direction.nunique()
    )
    assert sorted(scored.groups) == sorted(class_counts.index[class_counts == 2])
    for symbol, actual in scored:
        df = features[features.symbol == symbol]
        model = fit_logistic(
            df[df.trains][INPUTS], df[df.trains].next_day_direction, PENALTY
        )
        assert actual.is_training_data.tolist() == df.trains.tolist()
        np.testing.assert_array_equal(actual.next_direction, df.next_day_direction)
        assert actual.prob_up.to_numpy() == pytest.approx(
            predict_probabilities(model, df), abs=1e-4
        )


def test_next_day_models_are_evaluated_on_holdout_data(spark, data_dir, features):
    expected = {}
    for symbol, symbol_df in features.dropna(subset="next_day_direction").groupby(
        "symbol"
    ):
        train = symbol_df[symbol_df.trains]
        test = symbol_df[~symbol_df.trains]
        if train.next_day_direction.nunique() == 2 and len(test):
            prob_up = predict_probabilities(
                fit_logistic(train[INPUTS], train.next_day_direction, PENALTY), test
            )
            accuracy = (
                np.where(prob_up >= 0.5, 1, -1) == test.next_day_direction
            ).mean()
            expected[symbol] = pytest.approx((len(test), accuracy))
    report = evaluate_next_day_models(spark, data_dir).collect()
    assert {row.symbol: (row.n, row.accuracy) for row in report} == expected


def test_pooled_model_matches_reference_solver(spark, data_dir, features):
    train = features[features.date <= TRAIN_END]
    reference_model = fit_logistic(train[INPUTS], train[LABEL], PENALTY)
    expected = {
        term["feature"]: (term["mean"], term["scale"], term["weight"])
        for term in reference_model["terms"]
    }
    actual = {
        row.feature: row[1:]
        for row in pooled_direction_model(spark, data_dir).collect()
    }
    assert actual.pop("intercept") == (
        None,
        None,
        pytest.approx(reference_model["intercept"], abs=1e-5),
    )
    assert actual == {
        name: pytest.approx(params, rel=1e-9, abs=1e-5)
        for name, params in expected.items()
    }


def test_pooled_model_handles_constant_features_and_single_class(spark, tmp_path):
    def fit_pooled_terms(name, closes):
        prices = [
            {"row_id": 1, "symbol": "A", "date": date, "close": close, "rsi": 50.0}
            for date, close in zip(
                weekdays("2025-01-06", len(closes)), closes, strict=True
            )
        ]
        append_input_rows(tmp_path / name, "news_sentiment", [])
        model = pooled_direction_model(
            spark, append_input_rows(tmp_path / name, "daily_prices", prices)
        )
        return {row.feature: row[1:] for row in model.collect()}

    terms = fit_pooled_terms("mixed", [3.0, 4.0, 2.0])
    assert (
        len(terms) == 32
        and terms["rsi"] == (50, 0, 0)
        and terms["atr"] == (None, None, 0)
    )
    assert fit_pooled_terms("falling", [3.0, 2.0, 1.0]) == {}


def test_feed_ablation_trains_and_evaluates_each_input_set(spark, data_dir, features):
    labelled = features.dropna(subset="next_day_direction")
    train = labelled[labelled.trains]
    test = labelled[~labelled.trains]
    expected = {}
    for name, inputs in INPUT_SETS.items():
        model = fit_logistic(train[list(inputs)], train.next_day_direction, PENALTY)
        loss = balanced_log_loss(
            train.next_day_direction, predict_probabilities(model, train)
        )
        auc = area_under_roc(
            test.next_day_direction, predict_probabilities(model, test)
        )
        expected[name] = pytest.approx((len(train), len(test), loss, auc), abs=1e-5)
    assert {
        row.input_set: row[1:] for row in feed_ablation(spark, data_dir).collect()
    } == expected
