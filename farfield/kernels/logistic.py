"""Logistic regression on a small table of counts."""

from __future__ import annotations

import numpy as np

# Keeps the weights finite when the classes are separable or the input is empty.
RIDGE_PENALTY = 0.01

NEWTON_STEPS = 60


def fit_logistic(
    features: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit an intercept and one weight per row of ``features``, which are in priority order.

    The features are alternative measures of the same signal, and the first is always used. To avoid
    overfitting when labels are scarce, later features get zero weight unless their weights have the
    same sign as the first and they improve the Bayesian information criterion (BIC).
    """
    design = np.vstack([np.ones(len(successes)), features])
    bic_penalty = np.log1p(trials.sum()) / 2

    def penalized_log_likelihood(weights: np.ndarray) -> float:
        log_odds = weights @ design[: len(weights)]
        return (
            successes @ log_odds
            - trials @ np.logaddexp(0, log_odds)
            - bic_penalty * len(weights)
        )

    fits = (
        _fit_newton(design[:n], successes, trials) for n in range(2, len(design) + 1)
    )
    best = max(
        (weights for weights in fits if (weights[1:] * weights[1] >= 0).all()),
        key=penalized_log_likelihood,
    )
    return np.pad(best, (0, len(design) - len(best)))


def _fit_newton(
    design: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    weights = np.zeros(len(design))
    for _ in range(NEWTON_STEPS):
        prob = (1 + np.tanh(weights @ design / 2)) / 2
        gradient = design @ (successes - trials * prob) - RIDGE_PENALTY * weights
        neg_hessian = (
            design * trials * prob * (1 - prob)
        ) @ design.T + RIDGE_PENALTY * np.eye(len(design))
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights
