"""Score feature rows with stored models. Models are stored as rows, so this is a join and a sum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.defaults import THRESHOLD
from tickerloom.functions.dates import utc_date
from tickerloom.functions.numbers import is_finite_sql
from tickerloom.functions.probabilities import (
    label_probabilities,
    predicted_direction,
    predicted_prob,
)
from tickerloom.operators.features import input_vector
from tickerloom.operators.joins import asof_join
from tickerloom.operators.versions import latest_per_key
from tickerloom.schemas import DAY_KEY, MODEL_INPUTS

PREDICTION = "predicted_price_direction"
PROBABILITIES = "predicted_price_direction_probs"

TERM_CONTRIBUTION_EXPR = "coalesce(t.weight * (inputs[t.slot] - t.mean) / t.scale, 0D)"
LOG_ODDS_EXPR = (
    f"intercept + aggregate(terms, 0D, (total, t) -> total + {TERM_CONTRIBUTION_EXPR})"
)


def predict_direction(
    features: DataFrame,
    models: DataFrame,
    threshold: Column | float = THRESHOLD,
    key: str = "symbol",
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Score each feature row with the model joined on ``key``; rows without a model are dropped.

    Adds ``prob_up``, the predicted direction, its ``predicted_prob`` and an array of both class
    probabilities. Model columns other than ``intercept`` and ``terms`` are passed through.
    """
    df = features.withColumn("inputs", input_vector(inputs))
    return _score_rows(df.join(_prepare_models(models, inputs), key), threshold)


def with_log_odds(
    features: DataFrame, models: DataFrame, output_column: str
) -> DataFrame:
    """Add the log-odds of a price increase as ``output_column``; null if a symbol has no model."""
    prepared_models = _prepare_models(models.select("symbol", "intercept", "terms"))
    df = features.withColumn("inputs", input_vector()).join(
        prepared_models, "symbol", "left"
    )
    return df.select(*features.columns, F.expr(LOG_ODDS_EXPR).alias(output_column))


def explain_predictions(features: DataFrame, models: DataFrame) -> DataFrame:
    """Explode each prediction into one row per ``feature``, including the intercept.

    ``part`` is the feature's contribution to the log-odds, and ``other_parts`` is the sum of all
    other contributions.
    """
    term_sum_sql = f"aggregate(terms, 0D, (total, t) -> if(t.slot = slot, total + {TERM_CONTRIBUTION_EXPR}, total))"
    contributions_sql = (
        f"array_append(transform(inputs, (input, slot) -> {term_sum_sql}), intercept)"
    )
    other_sum_sql = (
        "aggregate(filter(parts, (part, other) -> other != slot), 0D, (a, b) -> a + b)"
    )
    df = features.select(*DAY_KEY, input_vector().alias("inputs"))
    df = df.join(_prepare_models(models), "symbol")
    return (
        _score_rows(df.withColumn("parts", F.expr(contributions_sql)), THRESHOLD)
        .select("*", F.posexplode_outer("parts").alias("slot", "part"))
        .withColumn("feature", F.lit([*MODEL_INPUTS, "intercept"])[F.col("slot")])
        .withColumn("other_parts", F.expr(other_sum_sql))
        .drop("parts", "slot")
    )


def predict_asof(features: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each feature row with the highest model version trained before its date (UTC)."""
    df = features.withColumn("inputs", input_vector())
    return _score_rows(_join_models_asof(df, versions, delay_days=1), THRESHOLD)


def predict_runs(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Score each past run's ``days`` array of input vectors, returning one row per day.

    A run uses its symbol's highest model version trained on or before its ``date`` (UTC).
    """
    joined = _join_models_asof(runs, versions, delay_days=0)
    return _score_rows(
        joined.withColumn("inputs", F.explode("days")).drop("days"), THRESHOLD
    )


def _join_models_asof(df: DataFrame, versions: DataFrame, delay_days: int) -> DataFrame:
    """As-of join each row to the highest model version available on its date.

    Rows that predate their symbol's first model are filtered out before the shuffle.
    """
    known_from = F.date_add(utc_date("trained_at"), delay_days).alias("known_from")
    dated_versions = versions.select(
        "symbol", known_from, "version_id", "intercept", "terms"
    )
    models = _prepare_models(
        latest_per_key(dated_versions, ["symbol", "known_from"], "version_id")
    )
    first_dates = dated_versions.groupBy("symbol").agg(
        F.min("known_from").alias("first_known")
    )
    eligible = (
        df.join(first_dates, "symbol").filter("date >= first_known").drop("first_known")
    )
    return asof_join(eligible, models, "symbol", ["version_id"])


def _prepare_models(
    models: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Resolve each term to its input vector index and drop invalid terms, once per model."""
    names_sql = ", ".join(f"'{name}'" for name in inputs)
    all_finite_sql = " AND ".join(
        is_finite_sql(field) for field in ("t.mean", "t.scale", "t.weight")
    )
    terms_sql = f"""
        filter(
            transform(terms, t -> struct(
                int(array_position(array({names_sql}), t.feature)) - 1 AS slot,
                t.mean AS mean, t.scale AS scale, t.weight AS weight)),
            t -> t.slot >= 0 AND t.scale != 0 AND {all_finite_sql})
    """
    intercept_sql = f"if({is_finite_sql('intercept')}, intercept, 0D)"
    return models.withColumns(
        {"intercept": F.expr(intercept_sql), "terms": F.expr(terms_sql)}
    )


def _score_rows(df: DataFrame, threshold: Column | float) -> DataFrame:
    """Add prediction columns to rows that contain the ``inputs`` vector and a prepared model."""
    prob_up = F.col("prob_up")
    direction = predicted_direction(prob_up, threshold)
    probabilities = label_probabilities(prob_up)
    return (
        df.withColumn("prob_up", F.expr(f"1 / (1 + exp(-({LOG_ODDS_EXPR})))"))
        .withColumns({PREDICTION: direction, PROBABILITIES: probabilities})
        .withColumn("predicted_prob", predicted_prob(probabilities, direction))
        .drop("inputs", "intercept", "terms")
    )
