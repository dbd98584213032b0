"""Model retraining and promotion to the versioned model store."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.defaults import EVAL_END, TRAIN_END
from tickerloom.functions.dates import utc_midnight
from tickerloom.functions.probabilities import negative_log_likelihood
from tickerloom.operators.rows import filter_period, with_constant_columns
from tickerloom.operators.scoring import with_log_odds
from tickerloom.operators.versions import current_models
from tickerloom.plans.inputs import read_features
from tickerloom.plans.models.training import fit_models
from tickerloom.schemas import LABEL
from tickerloom.session import cached
from tickerloom.sources.warehouse import ResumableRun, Warehouse, input_digest

__all__ = ["retrain_and_promote_models"]


def retrain_and_promote_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_end: date = TRAIN_END,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Retrain each symbol's model, promote those that improve, and return all comparisons.

    A candidate is promoted if it has a lower holdout log loss than the current model, or if the
    symbol has no stored model. Promoted models are appended to a working copy of the model store,
    with ``trained_at`` set to ``eval_end``, the last day used to select them. Their version IDs are
    persisted first, so a restart does not create duplicates.
    """
    warehouse = Warehouse(spark, out_dir)
    store = warehouse.working_copy("direction_models", data_dir)
    digest = input_digest(
        spark, data_dir, "daily_prices", "news_sentiment", "direction_models"
    )
    run = ResumableRun(warehouse, "promotion", digest, train_end, eval_end)
    with cached(read_features(spark, data_dir, through=eval_end)) as features:
        fitted = run.stage("candidate_models", lambda: fit_models(features, train_end))
        candidates = fitted.filter("status = 'trained'")
        holdout = filter_period(features, train_end)
        comparisons = run.stage(
            "promotions",
            lambda: _compare_with_current_models(candidates, store.read(), holdout),
        )

    promoted = comparisons.filter("promoted").withColumnRenamed(
        "new_version_id", "version_id"
    )
    store.append_if_absent(
        with_constant_columns(
            promoted, trained_at=utc_midnight(eval_end), action="promoted"
        )
    )
    return comparisons


def _compare_with_current_models(
    candidates: DataFrame, versions: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compare each candidate with its symbol's latest model version.

    Both losses are computed in the same aggregation, so identical models tie exactly.
    """
    incumbents = current_models(versions)
    scored = with_log_odds(
        with_log_odds(holdout, candidates, "candidate"), incumbents, "incumbent"
    )
    losses = scored.groupBy("symbol").agg(
        F.count("*").alias("n_holdout"), _log_loss("candidate"), _log_loss("incumbent")
    )
    next_version_id = (versions.agg(F.max("version_id")).first()[0] or 0) + 1
    promotion_condition = "incumbent_version_id IS NULL OR nvl(candidate_log_loss < incumbent_log_loss, false)"
    incumbent_ids = incumbents.selectExpr(
        "symbol", "version_id AS incumbent_version_id"
    )
    return (
        candidates.join(incumbent_ids, "symbol", "left")
        .join(losses, "symbol", "left")
        .selectExpr(
            "symbol",
            "n_train",
            "nvl(n_holdout, 0) AS n_holdout",
            "intercept",
            "terms",
            "incumbent_version_id",
            "candidate_log_loss",
            "incumbent_log_loss",
            f"{promotion_condition} AS promoted",
            f"if({promotion_condition}, {next_version_id} + monotonically_increasing_id(), null) AS new_version_id",
        )
    )


def _log_loss(log_odds_col: str) -> Column:
    likelihood = F.expr(f"1 / (1 + exp(-{log_odds_col} * {LABEL}))")
    return F.avg(
        F.when(F.isnotnull(log_odds_col), negative_log_likelihood(likelihood))
    ).alias(f"{log_odds_col}_log_loss")
