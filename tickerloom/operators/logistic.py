"""The arithmetic of class-weighted, L2-penalised logistic regression, as used inside tasks.

The objective is the average of the two classes' mean log losses, plus ``penalty / 2`` times the
sum of squared weights; the intercept is not penalised. It is strictly convex, and Newton's method
reaches its optimum in about eight evaluations.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import Any

import numpy as np

# An input that varies less than this is constant but for floating-point noise.
MIN_STDDEV = 1e-9

# A smaller weight counts as this when it sets a penalty, which therefore stays finite.
MIN_WEIGHT = 1e-3

# Newton's method stops once a full step promises to lower the objective by less than this.
TOLERANCE = 1e-9
MAX_EVALUATIONS = 200

# One penalty for all inputs, or one for each.
Penalty = float | np.ndarray

# A log loss, its gradient and its Hessian. Each is a sum over rows, so parts can be added up.
LossDerivatives = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Scaling:
    """Mean and population deviation of each input over its known training values."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, inputs: np.ndarray) -> "Scaling":
        """Measure a matrix with a row per day and NaN for unknown values."""
        known = np.isfinite(inputs)
        count = np.maximum(known.sum(axis=0), 1)
        # Measuring from one of its own values keeps a constant input's deviation at exactly zero.
        origin = np.where(known, inputs, 0)[
            known.argmax(axis=0), np.arange(inputs.shape[1])
        ]
        mean = origin + np.where(known, inputs - origin, 0).sum(axis=0) / count
        return cls(
            mean, np.sqrt((np.where(known, inputs - mean, 0) ** 2).sum(axis=0) / count)
        )

    @property
    def varies(self) -> np.ndarray:
        """Which inputs can be standardised: those neither constant nor so wild as to overflow."""
        return np.isfinite(self.deviation) & (self.deviation >= MIN_STDDEV)

    def design(self, inputs: np.ndarray) -> np.ndarray:
        """A column of ones, then the standardised inputs; unknown and constant ones become 0."""
        design = np.zeros((len(inputs), len(self.mean) + 1))
        design[:, 0] = 1
        usable = np.isfinite(inputs) & self.varies
        np.divide(inputs - self.mean, self.deviation, out=design[:, 1:], where=usable)
        return design


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model. ``coefficients`` holds the intercept and then one weight per input."""

    scaling: Scaling
    coefficients: np.ndarray
    log_loss: float

    def prob_up(self, inputs: np.ndarray) -> np.ndarray:
        """Probability of a rise for each row."""
        return _sigmoid(self.scaling.design(inputs) @ self.coefficients)

    def losses(self, inputs: np.ndarray, is_up: np.ndarray) -> np.ndarray:
        """Log loss of each row, exact even where its probability is too close to 1 to tell."""
        return _log_losses(self.scaling.design(inputs) @ self.coefficients, is_up)

    def as_row(self, names: Sequence[str]) -> dict[str, Any]:
        """The model's stored columns, with a term for each input that varies."""
        intercept, *weights = self.coefficients
        parts = zip(
            names, self.scaling.mean, self.scaling.deviation, weights, strict=True
        )
        terms = [
            {"feature": name, "mean": mean, "scale": deviation, "weight": weight}
            for name, mean, deviation, weight in compress(parts, self.scaling.varies)
        ]
        return {"intercept": intercept, "terms": terms, "train_log_loss": self.log_loss}


def fit(
    inputs: np.ndarray,
    is_up: np.ndarray,
    penalty: Penalty,
    start: LogisticFit | None = None,
) -> LogisticFit:
    """Fit rows that hold both classes. A similar model as ``start`` only saves evaluations."""
    scaling = Scaling.of(inputs)
    design = scaling.design(inputs)
    weights = balanced_sample_weights(is_up, is_up.sum(), (~is_up).sum())

    def evaluate(coefficients: np.ndarray) -> LossDerivatives:
        return compute_loss_derivatives(design, is_up, weights, coefficients)

    penalties = build_penalty_vector(inputs.shape[1], penalty)
    # A start that does worse than a coin may be so saturated that it has no curvature to follow.
    warm = start is not None and evaluate(start.coefficients)[0] < np.log(2)
    best = minimise_newton(
        evaluate, penalties, start.coefficients if warm else np.zeros(len(penalties))
    )
    return LogisticFit(scaling, best, evaluate(best)[0])


def refit_adaptively(
    first: LogisticFit, inputs: np.ndarray, is_up: np.ndarray, penalty: float
) -> LogisticFit:
    """Fit again, with each input's penalty divided by the square of its weight in a first fit.

    An even penalty spreads weight over the many inputs that move with the price level, and those
    mislead once the price leaves its training range. This step of adaptive ridge regression
    (Grandvalet, 1998) frees the inputs that carry signal and all but removes the others.
    """
    sizes = np.maximum(np.abs(first.coefficients[1:]), MIN_WEIGHT)
    return fit(inputs, is_up, penalty / sizes**2, start=first)


def balanced_sample_weights(is_up: np.ndarray, n_up: int, n_down: int) -> np.ndarray:
    """Row weights under which each class, over all training rows, weighs one half."""
    return np.where(is_up, 0.5 / n_up, 0.5 / n_down)


def build_penalty_vector(inputs: int, penalty: Penalty) -> np.ndarray:
    """The penalty on each coefficient: none on the intercept."""
    return np.append(0, np.full(inputs, penalty))


def compute_loss_derivatives(
    design: np.ndarray, is_up: np.ndarray, weights: np.ndarray, coefficients: np.ndarray
) -> LossDerivatives:
    """The weighted log loss of some rows, with its first and second derivatives."""
    log_odds = design @ coefficients
    up = _sigmoid(log_odds)
    loss = weights @ _log_losses(log_odds, is_up)
    scaled = design * np.sqrt(weights * up * (1 - up))[:, None]
    return loss, design.T @ (weights * (up - is_up)), scaled.T @ scaled


def minimise_newton(
    evaluate: Callable[[np.ndarray], LossDerivatives],
    penalties: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Newton's method on a penalised loss, halving any step that fails to lower it."""
    point = start
    step = np.zeros_like(start)
    lowest = np.inf
    for _ in range(MAX_EVALUATIONS):
        trial = point - step
        loss, gradient, hessian = evaluate(trial)
        objective = loss + penalties @ trial**2 / 2
        if objective > lowest:
            step = step / 2
            continue
        point, lowest = trial, objective
        gradient = gradient + penalties * point
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        if gradient @ step / 2 < TOLERANCE:
            return point - step
    raise ArithmeticError(f"no optimum found in {MAX_EVALUATIONS} evaluations")


def _log_losses(log_odds: np.ndarray, is_up: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(is_up, -log_odds, log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
