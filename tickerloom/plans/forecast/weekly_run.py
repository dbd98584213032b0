"""Weekly forecast and diagnostics pipelines, each of which trains its own models.

Every stage is materialized as a table. A run is identified by its dates, symbols and input files;
restarting with the same values reruns only the incomplete stages.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import (
    EVAL_END,
    FOLD_THRESHOLD,
    FORECAST_RUN_DATE,
    TRAIN_END,
    VOTING_DAYS,
    WEEKLY_FOLDS,
    Fold,
)
from tickerloom.operators import evaluation
from tickerloom.operators.calibration import calibration_curve
from tickerloom.operators.features import build_features
from tickerloom.operators.ranking import single_slice
from tickerloom.operators.rows import filter_period
from tickerloom.operators.voting import (
    WEEKLY_FORECAST_COLUMNS,
    attach_forecast_week,
    predict_days,
    weekly_vote,
)
from tickerloom.operators.windows import is_among_latest
from tickerloom.plans.features.panel import read_panel
from tickerloom.plans.models.training import (
    build_evaluation_report,
    fit_models,
    score_period,
)
from tickerloom.sources.layout import Layout
from tickerloom.sources.warehouse import (
    STORE_KEYS,
    ResumableRun,
    Warehouse,
    input_digest,
)

__all__ = ["weekly_forecast_run", "model_diagnostics_run"]

# This sort order lets the training, holdout and voting-day scans skip unrelated row groups.
VOTING_DAY_LAYOUT = Layout(order=["is_voting_day", "date"])


def weekly_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FORECAST_RUN_DATE,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Merge, build features, train, evaluate, predict and vote; publish and return the forecasts.

    Forecasts are published atomically in the final stage, so readers never see partial results.
    """
    fingerprint = _fingerprint_inputs(spark, data_dir, symbols)
    run = ResumableRun(
        Warehouse(spark, out_dir),
        "forecast",
        fingerprint,
        run_date,
        train_end,
        eval_end,
    )
    features, models = _run_training_stages(run, data_dir, train_end, symbols)
    score_holdout = partial(score_period, features, models, train_end, eval_end)
    stage_outputs = run.stages(
        {
            "evaluations": lambda: build_evaluation_report(score_holdout(), train_end),
            "predictions": lambda: predict_days(
                features.filter("is_voting_day"), models
            ),
        }
    )
    votes = run.stage("weekly_votes", lambda: weekly_vote(stage_outputs["predictions"]))
    forecasts = attach_forecast_week(votes, run_date)
    return run.stage("weekly_calls", lambda: forecasts.select(*WEEKLY_FORECAST_COLUMNS))


def model_diagnostics_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = FORECAST_RUN_DATE,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
    folds: Sequence[Fold] = WEEKLY_FOLDS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Train models, tune each symbol's threshold on the holdout set and write five reports.

    The reports are the ROC points, the calibration curve, the per-fold metrics, and the metrics and
    confusion matrix at the tuned threshold. Returns each symbol's threshold and confusion counts.
    """
    run_params = (
        _fingerprint_inputs(spark, data_dir, symbols),
        run_date,
        train_end,
        eval_end,
        *folds,
    )
    run = ResumableRun(Warehouse(spark, out_dir), "diagnostics", *run_params)
    features, models = _run_training_stages(run, data_dir, train_end, symbols)
    trained_models = models.filter("status = 'trained'")
    after = min(train_end, *(fold.train_end for fold in folds))
    through = max(eval_end, *(fold.test_end for fold in folds))
    compute_scores = partial(score_period, features, trained_models, after, through)
    scored = run.stage("diagnostic_scores", compute_scores).repartition("symbol")
    holdout = filter_period(scored, train_end, eval_end)
    points = evaluation.roc_points(holdout, slicer=single_slice)
    evaluate_folds = partial(
        evaluation.rolling_evaluation, scored, folds, FOLD_THRESHOLD, single_slice
    )
    reports = run.stages(
        {
            "roc_points": lambda: points.withColumnsRenamed(
                evaluation.CONFUSION_COLUMNS
            ),
            "reliability": lambda: calibration_curve(holdout, slicer=single_slice),
            "fold_metrics": evaluate_folds,
        }
    )
    stored_points = reports["roc_points"].toDF(*points.columns)
    tuned = run.stage(
        "tuned_metrics", lambda: evaluation.select_best_threshold(stored_points)
    )
    run.stage("confusion_matrix", lambda: evaluation.confusion_matrix(tuned))
    threshold_cols = ("threshold", "youden_j", *evaluation.CONFUSION_COLUMNS)
    return tuned.select(
        "symbol", "n_up", "n_down", *threshold_cols, "accuracy", "roc_auc"
    )


def _fingerprint_inputs(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None
) -> tuple:
    universe = None if symbols is None else sorted(set(symbols))
    return input_digest(spark, data_dir, *STORE_KEYS), universe


def _run_training_stages(
    run: ResumableRun, data_dir: str, train_end: date, symbols: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Run the stages shared by both jobs and return the materialized features and models."""
    panel = run.stage(
        "panel", lambda: read_panel(run.warehouse.spark, data_dir, symbols)
    )
    features = run.stage(
        "features", lambda: _build_features_with_voting_flag(panel), VOTING_DAY_LAYOUT
    )
    return features, run.stage(
        "direction_models", lambda: fit_models(features, train_end)
    )


def _build_features_with_voting_flag(panel: DataFrame) -> DataFrame:
    """Build features and flag voting days in the same sort, so later stages only need a filter."""
    return build_features(panel).withColumn(
        "is_voting_day", is_among_latest(VOTING_DAYS)
    )
