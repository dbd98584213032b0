"""Naive reference implementations of metrics and model fitting, independent of the library."""

import numpy as np
import pandas as pd


def area_under_roc(labels, scores) -> float | None:
    """Return the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos_scores = scores[labels == 1]
    neg_scores = np.sort(scores[labels == -1])
    if not (len(pos_scores) and len(neg_scores)):
        return None
    doubled_ranks = np.searchsorted(neg_scores, pos_scores, "left") + np.searchsorted(
        neg_scores, pos_scores, "right"
    )
    return doubled_ranks.mean() / 2 / len(neg_scores)


def quantile_rank_error(values, estimate: float, quantile: float) -> float:
    """Return the smallest distance between a rank of ``estimate`` and the quantile's rank.

    ``estimate`` must be present in ``values``.
    """
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    return np.abs(ranks - quantile * len(values)).min()


def predict_probabilities(model, features: pd.DataFrame, of=1) -> np.ndarray:
    """Return each row's probability of direction ``of``, using ``intercept`` and ``terms``."""
    log_odds = np.full(len(features), model["intercept"])
    for term in model["terms"]:
        standardised = (features[term["feature"]] - term["mean"]) / term["scale"]
        log_odds += term["weight"] * standardised.fillna(0).to_numpy()
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds * np.asarray(of)))


def log_losses(labels, p_up) -> np.ndarray:
    """Return the per-row log loss, given the predicted probability of an up move."""
    return -np.log(np.maximum(np.where(np.asarray(labels) == 1, p_up, 1 - p_up), 1e-15))


def balanced_log_loss(labels, p_up) -> float:
    """Return the log loss macro-averaged over the two classes."""
    return pd.Series(log_losses(labels, p_up)).groupby(np.asarray(labels)).mean().mean()


def fit_adaptive_logistic(
    features: pd.DataFrame, labels: pd.Series, penalty: float
) -> dict:
    """Fit a logistic regression with an adaptive L2 penalty.

    Each feature is rescaled by the magnitude of its first-pass weight, which is equivalent to
    dividing its penalty by the square of that magnitude.
    """
    terms = fit_logistic(features, labels, penalty)["terms"]
    magnitudes = pd.Series(
        {term["feature"]: max(abs(term["weight"]), 1e-3) for term in terms}
    )
    return fit_logistic(features[magnitudes.index], labels, penalty, stretch=magnitudes)


def fit_logistic(
    features: pd.DataFrame, labels: pd.Series, penalty: float, stretch=1.0
) -> dict:
    """Fit a class-balanced, L2-regularised logistic regression by accelerated gradient descent."""
    mean, std = features.mean(), features.std(ddof=0)
    active_cols = std.index[std >= 1e-9]
    scale = std / stretch
    design = np.column_stack(
        [np.ones(len(features)), ((features - mean) / scale)[active_cols].fillna(0)]
    )
    sample_weights = (0.5 / labels.groupby(labels).transform("size")).to_numpy()
    is_up = (labels == 1).to_numpy()
    ridge = np.append(0, np.full(len(active_cols), penalty))
    step_size = 1 / (
        np.linalg.norm(design * np.sqrt(sample_weights)[:, None], 2) ** 2 / 4 + penalty
    )
    momentum = 1 - 2 * np.sqrt(step_size * penalty) / (1 + np.sqrt(step_size * penalty))
    coefs = lookahead = np.zeros(len(ridge))
    while True:
        gradient = (
            design.T
            @ (sample_weights * ((1 + np.tanh(design @ lookahead / 2)) / 2 - is_up))
            + ridge * lookahead
        )
        if np.abs(gradient).max() < 1e-9:
            break
        coefs, prev_coefs = lookahead - step_size * gradient, coefs
        lookahead = coefs + momentum * (coefs - prev_coefs)
    terms = [
        {"feature": name, "mean": mean[name], "scale": scale[name], "weight": weight}
        for name, weight in zip(active_cols, lookahead[1:], strict=True)
    ]
    return {"intercept": lookahead[0], "terms": terms}
