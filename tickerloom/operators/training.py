"""Train one direction model per symbol.

MLlib fits one model per call, which would require a Spark job per symbol. Instead, feature rows
are grouped by symbol, reusing the partitioning from the feature windows, and each task fits the
small models for its symbols. Additional folds or penalties reuse the group without a shuffle.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.defaults import PENALTY, Fold
from tickerloom.functions.probabilities import PROBABILITY_FLOOR
from tickerloom.operators import logistic
from tickerloom.operators.features import input_vector
from tickerloom.operators.rows import drop_null_rows, filter_period
from tickerloom.schemas import DAY_KEY, LABEL, MODEL_INPUTS, TERMS_TYPE

MODEL_COLUMNS = (
    f"status string, n_train bigint, n_up bigint, intercept double, terms {TERMS_TYPE}, "
    "train_log_loss double"
)

RowIterator = Iterator[dict[str, Any]]


@dataclass(frozen=True)
class _Days:
    """One symbol's labelled feature rows, in date order."""

    dates: np.ndarray
    inputs: np.ndarray
    is_up: np.ndarray

    def between(self, after: date, through: date) -> "_Days":
        mask = (self.dates > np.datetime64(after)) & (
            self.dates <= np.datetime64(through)
        )
        return _Days(self.dates[mask], self.inputs[mask], self.is_up[mask])

    def has_both_classes(self) -> bool:
        return 0 < self.is_up.sum() < len(self)

    def __len__(self) -> int:
        return len(self.dates)


def train_direction_models(
    training: DataFrame,
    label: str = LABEL,
    penalty: float = PENALTY,
    adaptive: bool = True,
) -> DataFrame:
    """Train one model per symbol, applying ``refit_adaptively`` if ``adaptive`` is set.

    A symbol with only one class gets the status ``one_class`` and an intercept-only model, whose
    confidence in that class increases with the number of training rows.
    """
    _require_positive([penalty])

    def train_symbol(samples: _Days) -> RowIterator:
        counts = {"n_train": len(samples), "n_up": int(samples.is_up.sum())}
        if samples.has_both_classes():
            model = logistic.fit(samples.inputs, samples.is_up, penalty)
            if adaptive:
                model = logistic.refit_adaptively(
                    model, samples.inputs, samples.is_up, penalty
                )
            yield {"status": "trained", **counts, **model.as_row(MODEL_INPUTS)}
        else:
            intercept = math.log(2 * len(samples) + 1) * (1 if counts["n_up"] else -1)
            yield {"status": "one_class", **counts, "intercept": intercept, "terms": []}

    return _apply_per_symbol(training, label, train_symbol, MODEL_COLUMNS)


def score_folds(
    features: DataFrame, folds: Sequence[Fold], penalty: float = PENALTY
) -> DataFrame:
    """Score each fold's test rows with a model trained only on rows through its ``train_end``."""
    _require_positive([penalty])
    sorted_folds = sorted(set(folds), key=lambda fold: (fold.train_end, fold.test_end))

    def fit_and_score(samples: _Days) -> RowIterator:
        initial_fit = None
        for fold in sorted_folds:
            train = samples.between(date.min, fold.train_end)
            test = samples.between(fold.train_end, fold.test_end)
            if train.has_both_classes() and len(test):
                initial_fit = logistic.fit(
                    train.inputs, train.is_up, penalty, start=initial_fit
                )
                model = logistic.refit_adaptively(
                    initial_fit, train.inputs, train.is_up, penalty
                )
                yield {
                    "train_end": fold.train_end,
                    "test_end": fold.test_end,
                    "n_train": len(train),
                    "actual": np.where(test.is_up, 1, -1).tolist(),
                    "prob_up": model.prob_up(test.inputs),
                }

    scored = _apply_per_symbol(
        filter_period(features, through=max(fold.test_end for fold in folds)),
        LABEL,
        fit_and_score,
        "train_end date, test_end date, n_train bigint, actual array<int>, prob_up array<double>",
    )
    fold_columns = ("symbol", "train_end", "test_end", "n_train")
    return scored.select(*fold_columns, F.inline(F.arrays_zip("actual", "prob_up")))


def compare_penalties(
    features: DataFrame, penalties: Sequence[float], train_end: date, eval_end: date
) -> DataFrame:
    """Compute the training and hold-out log loss for each symbol and penalty."""
    _require_positive(penalties)

    def evaluate_penalties(samples: _Days) -> RowIterator:
        train = samples.between(date.min, train_end)
        holdout = samples.between(train_end, eval_end)
        if not (train.has_both_classes() and len(holdout)):
            return
        model = None
        for penalty in sorted(set(penalties), reverse=True):
            model = logistic.fit(train.inputs, train.is_up, penalty, start=model)
            losses = model.losses(holdout.inputs, holdout.is_up)
            yield {
                "penalty": penalty,
                "train_log_loss": model.log_loss,
                "holdout_log_loss": np.minimum(
                    losses, -math.log(PROBABILITY_FLOOR)
                ).mean(),
            }

    output_ddl = "penalty double, train_log_loss double, holdout_log_loss double"
    return _apply_per_symbol(
        filter_period(features, through=eval_end), LABEL, evaluate_penalties, output_ddl
    )


def select_labelled_inputs(
    features: DataFrame, label: str, inputs: Sequence[str]
) -> DataFrame:
    """Drop unlabelled rows and select the key columns, the ``inputs`` vector and ``is_up``."""
    vector = input_vector(inputs).alias("inputs")
    is_up = F.expr(f"{label} = 1 AS is_up")
    return drop_null_rows(features, label).select(*DAY_KEY, vector, is_up)


def to_input_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length input vectors to a matrix, with NaN for null."""
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _apply_per_symbol(
    features: DataFrame,
    label: str,
    func: Callable[[_Days], RowIterator],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each symbol's labelled rows; it must yield rows matching ``output_ddl``."""
    schema = StructType.fromDDL(f"symbol string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        inputs = to_input_matrix(group["inputs"])
        samples = _Days(group["date"].to_numpy(), inputs, group["is_up"].to_numpy())
        symbol = group["symbol"][0].as_py()
        return pa.Table.from_pylist(
            [{"symbol": symbol, **row} for row in func(samples)], arrow_schema
        )

    return (
        select_labelled_inputs(features, label, MODEL_INPUTS)
        .groupBy("symbol")
        .applyInArrow(process_group, schema)
    )


def _require_positive(penalties: Sequence[float]) -> None:
    if min(penalties) <= 0:
        raise ValueError(
            "penalties must be positive: separable rows have no unpenalised optimum"
        )
