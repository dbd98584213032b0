"""Jobs that train, evaluate and store direction models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import EVAL_END, PENALTY, TRAIN_END
from tickerloom.functions.dates import evaluation_time, iso_date, utc_midnight
from tickerloom.operators import training
from tickerloom.operators.evaluation import evaluate_models
from tickerloom.operators.features import NEXT_LABEL, with_next_day_split
from tickerloom.operators.pooled import train_pooled_models
from tickerloom.operators.ranking import single_slice
from tickerloom.operators.rows import (
    drop_null_rows,
    filter_period,
    with_constant_columns,
)
from tickerloom.operators.scoring import predict_direction
from tickerloom.plans.inputs import read_features
from tickerloom.schemas import DAY_KEY, LABEL, METRICS, MODEL_INPUTS
from tickerloom.session import cached
from tickerloom.sources.warehouse import Warehouse

__all__ = [
    "train_direction_models",
    "evaluate_direction_models",
    "train_next_day_models",
    "evaluate_next_day_models",
    "pooled_direction_model",
]


def train_direction_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    penalty: float = PENALTY,
) -> DataFrame:
    """Train, store and return each symbol's class-weighted logistic model of same-day direction."""
    models = fit_models(
        read_features(spark, data_dir, through=train_end), train_end, penalty
    )
    stored = Warehouse(spark, out_dir).table("direction_models").replace(models)
    return stored.drop("version_id", "trained_at")


def evaluate_direction_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
    now: datetime | None = None,
) -> DataFrame:
    """Train and store the models, then store and return their holdout metrics."""
    warehouse = Warehouse(spark, out_dir)
    with cached(read_features(spark, data_dir, through=eval_end)) as features:
        models = warehouse.table("direction_models").replace(
            fit_models(features, train_end)
        )
        scored = score_period(features, models, train_end, eval_end)
        return warehouse.table("evaluations").replace(
            build_evaluation_report(scored, train_end, now)
        )


def train_next_day_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    penalty: float = PENALTY,
) -> DataFrame:
    """Train and store a next-day direction model per symbol and return scores for all days."""
    warehouse = Warehouse(spark, out_dir)
    split = with_next_day_split(read_features(spark, data_dir), train_end)
    features = warehouse.table("next_day_features").replace(split)
    # No feature strongly predicts the next day, so an adaptive penalty would only select noise.
    train_df = features.filter("is_training_data")
    fitted = training.train_direction_models(
        train_df, NEXT_LABEL, penalty, adaptive=False
    )
    models = warehouse.table("next_day_models").replace(
        fitted.filter("status = 'trained'")
    )
    scored = predict_direction(features, models)
    return scored.select(*DAY_KEY, NEXT_LABEL, "is_training_data", "prob_up")


def evaluate_next_day_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
) -> DataFrame:
    """Train the next-day models and return their out-of-sample metrics.

    No feature leaks this label, so unlike the same-day metrics, these measure forecasting skill.
    """
    scored = train_next_day_models(spark, data_dir, out_dir, train_end)
    holdout = drop_null_rows(scored.filter("NOT is_training_data"), NEXT_LABEL)
    return evaluate_models(
        holdout.withColumnRenamed(NEXT_LABEL, "actual"), slicer=single_slice
    )


def pooled_direction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    penalty: float = PENALTY,
) -> DataFrame:
    """Train and store one model across all symbols and return its terms and intercept."""
    features = read_features(spark, data_dir, through=train_end)
    fitted = train_pooled_models(features, LABEL, {"all": MODEL_INPUTS}, penalty)
    model = Warehouse(spark, out_dir).table("pooled_model").replace(fitted)
    intercept_expr = "struct('intercept' AS feature, null AS mean, null AS scale, intercept AS weight)"
    return model.selectExpr(f"inline(concat(terms, array({intercept_expr})))")


def fit_models(
    features: DataFrame, train_end: date, penalty: float = PENALTY
) -> DataFrame:
    """Fit a same-day direction model per symbol on the rows up to and including ``train_end``.

    ``version_id`` and ``trained_at`` are derived from ``train_end``, so jobs that score with
    stored model versions can also use these models.
    """
    train_df = filter_period(features, through=train_end)
    models = training.train_direction_models(train_df, LABEL, penalty)
    version_id = F.lit(f"{train_end:%Y%m%d}").cast("bigint")
    return with_constant_columns(
        models, version_id=version_id, trained_at=utc_midnight(train_end)
    )


def score_period(
    features: DataFrame, models: DataFrame, after: date, through: date
) -> DataFrame:
    """Score the feature rows with ``after < date <= through``.

    A symbol has at most one row per day, so the result is safe to partition by symbol, which
    avoids further shuffles during evaluation.
    """
    predictions = predict_direction(filter_period(features, after, through), models)
    return predictions.selectExpr(
        *DAY_KEY, f"{LABEL} AS actual", "prob_up"
    ).repartition("symbol")


def build_evaluation_report(
    scored: DataFrame, train_end: date, now: datetime | None = None
) -> DataFrame:
    """Return each symbol's holdout metrics with its model ID and the evaluation timestamp."""
    model_id = F.concat_ws(
        "/", F.lit("direction"), "symbol", iso_date(F.lit(train_end))
    )
    metadata_columns = {"model_id": model_id, "evaluation_time": evaluation_time(now)}
    report = evaluate_models(scored, slicer=single_slice).withColumns(metadata_columns)
    return report.select("symbol", *metadata_columns, "n", "n_up", *METRICS)
