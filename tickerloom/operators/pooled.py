"""Train pooled direction models on the rows of all symbols.

Each Newton step is a single scan. Tasks reduce their partitions to a loss, gradient and Hessian,
Spark sums them, and only the totals (about a thousand numbers per model) are collected. This takes
about eight scans, whereas a quasi-Newton solver needs dozens on features this collinear.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.defaults import PENALTY
from tickerloom.operators import logistic
from tickerloom.operators.training import to_input_matrix, select_labelled_inputs
from tickerloom.schemas import TERMS_TYPE
from tickerloom.session import cached

POOLED_SCHEMA = f"input_set string, n_train bigint, intercept double, terms {TERMS_TYPE}, train_log_loss double"


@dataclass(frozen=True)
class _ModelSpec:
    """A model's feature indices in the input vector and its slice of the joint coefficients."""

    name: str
    slots: dict[str, int]
    block: slice

    @property
    def columns(self) -> list[int]:
        """The model's column indices in the design matrix, starting with the intercept."""
        return [0, *(1 + index for index in self.slots.values())]


@dataclass(frozen=True)
class _TrainingStats:
    """Global training statistics that each task needs to standardise and weight its rows."""

    scaling: logistic.Scaling
    n_up: int
    n_down: int


def train_pooled_models(
    training: DataFrame,
    label: str,
    input_sets: Mapping[str, Sequence[str]],
    penalty: float = PENALTY,
) -> DataFrame:
    """Train one model per named feature set, sharing the same scans.

    The result is empty unless both classes are present. Every feature gets a term; constant or
    all-null features have weight 0.
    """
    all_features = list(
        dict.fromkeys(name for names in input_sets.values() for name in names)
    )
    models, offset = [], 0
    for name, features in input_sets.items():
        block = slice(offset, offset + 1 + len(features))
        models.append(
            _ModelSpec(
                name,
                {feature: all_features.index(feature) for feature in features},
                block,
            )
        )
        offset = block.stop

    with cached(
        select_labelled_inputs(training, label, all_features).select("inputs", "is_up")
    ) as df:
        stats = _compute_training_stats(df, len(all_features))
        has_both_classes = stats.n_up and stats.n_down
        model_rows = (
            list(_fit_jointly(df, stats, models, penalty)) if has_both_classes else []
        )
    schema = StructType.fromDDL(POOLED_SCHEMA)
    table = pa.Table.from_pylist(model_rows, to_arrow_schema(schema))
    return training.sparkSession.createDataFrame(table, schema)


def _compute_training_stats(df: DataFrame, n_features: int) -> _TrainingStats:
    """Compute class counts and feature means and stddevs, collecting one row per feature."""
    stats = (
        df.selectExpr("is_up", "posexplode_outer(inputs) AS (slot, value)")
        .groupBy("slot")
        .agg(
            F.expr("avg(value) AS mean"),
            F.expr("stddev_pop(value) AS deviation"),
            F.expr("count_if(is_up) AS n_up"),
            F.expr("count_if(NOT is_up) AS n_down"),
        )
        .collect()
    )
    moments = np.full((2, n_features), np.nan)
    for row in stats:
        moments[:, row.slot] = row.mean, row.deviation
    n_up, n_down = (stats[0].n_up, stats[0].n_down) if stats else (0, 0)
    return _TrainingStats(logistic.Scaling(*moments), n_up, n_down)


def _fit_jointly(
    df: DataFrame, stats: _TrainingStats, models: Sequence[_ModelSpec], penalty: float
) -> Iterator[dict[str, Any]]:
    """Fit all models as one block-diagonal problem and yield a ``POOLED_SCHEMA`` row for each."""
    penalties = np.concatenate(
        [logistic.build_penalty_vector(len(spec.slots), penalty) for spec in models]
    )
    history = []

    def evaluate(coefficients: np.ndarray) -> logistic.LossDerivatives:
        derivatives = _scan(df, stats, models, coefficients)
        history.append((coefficients, derivatives))
        losses, gradients, hessians = zip(*derivatives, strict=True)
        joint_hessian = np.zeros((len(coefficients), len(coefficients)))
        for model, hessian in zip(models, hessians, strict=True):
            joint_hessian[model.block, model.block] = hessian
        return sum(losses), np.concatenate(gradients), joint_hessian

    optimum = logistic.minimise_newton(evaluate, penalties, np.zeros(len(penalties)))
    last_coefficients, last_derivatives = history[-1]
    means, scales = (
        pa.array(values, from_pandas=True).to_pylist()
        for values in (stats.scaling.mean, stats.scaling.deviation)
    )
    for model, (loss, gradient, _) in zip(models, last_derivatives, strict=True):
        intercept, *weights = optimum[model.block]
        yield {
            "input_set": model.name,
            "n_train": stats.n_up + stats.n_down,
            "intercept": intercept,
            "terms": [
                {
                    "feature": feature,
                    "mean": means[index],
                    "scale": scales[index],
                    "weight": weight,
                }
                for (feature, index), weight in zip(
                    model.slots.items(), weights, strict=True
                )
            ],
            # The final step is tiny, so a first-order approximation avoids another scan.
            "train_log_loss": loss
            + gradient @ (optimum - last_coefficients)[model.block],
        }


def _scan(
    df: DataFrame,
    stats: _TrainingStats,
    models: Sequence[_ModelSpec],
    coefficients: np.ndarray,
) -> list[logistic.LossDerivatives]:
    """Compute every model's loss, gradient and Hessian in one pass over the data."""
    dims = [len(model.columns) for model in models]
    flat_sizes = [1 + dim + dim**2 for dim in dims]

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sum(flat_sizes))
        for batch in batches:
            design = stats.scaling.design(to_input_matrix(batch["inputs"]))
            is_up = batch["is_up"].to_numpy(zero_copy_only=False)
            weights = logistic.balanced_sample_weights(is_up, stats.n_up, stats.n_down)
            derivatives = (
                logistic.compute_loss_derivatives(
                    design[:, model.columns], is_up, weights, coefficients[model.block]
                )
                for model in models
            )
            sums += np.concatenate(
                [np.ravel(values) for result in derivatives for values in result]
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = df.mapInArrow(reduce_partition, "cell bigint, value double")
    cell_sums = partial_sums.groupBy("cell").sum("value").collect()
    totals = np.array([value for _, value in sorted(cell_sums)])
    return [
        (flat[0], flat[1 : 1 + dim], flat[1 + dim :].reshape(dim, dim))
        for flat, dim in zip(
            np.split(totals, np.cumsum(flat_sizes)[:-1]), dims, strict=True
        )
    ]
