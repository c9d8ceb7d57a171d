"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(score - threshold k), with one score for all k."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: weights shared by all grades, and ascending thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k."""
        return _sigmoid(features.dot(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_features: int,
    n_levels: int,
    l2_penalty: float,
) -> OrdinalModel:
    """Fit ``grades`` in ``[0, n_levels)`` by maximum likelihood, with L2 regularisation of the weights."""
    initial_params = np.zeros(n_features + n_levels - 1)
    fitted_params = _minimise_lbfgs(
        lambda params: ordinal_loss(params, features, grades, n_features, l2_penalty),
        initial_params,
    )
    return OrdinalModel(
        fitted_params[:n_features], _steps_to_thresholds(fitted_params[n_features:])
    )


def ordinal_loss(
    params: np.ndarray,
    features: SparseRows,
    grades: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient."""
    weights = params[:n_features]
    steps = params[n_features:]
    cutpoints = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    scores = features.dot(weights)
    upper = cutpoints[grades + 1] - scores
    lower = cutpoints[grades] - scores
    # For numerical stability, split sigmoid(upper) - sigmoid(lower) into three factors whose logarithms stay finite.
    gap = -np.expm1(np.minimum(lower - upper, -1e-12))
    loss = (
        np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
        + l2_penalty * weights @ weights / 2
    )

    grad_upper = -_sigmoid(-upper) - (1 - gap) / gap
    grad_lower = _sigmoid(lower) + (1 - gap) / gap
    grad_scores = -(grad_upper + grad_lower)
    grad_weights = l2_penalty * weights + np.bincount(
        features.columns, features.values * grad_scores[features.rows], n_features
    )
    grad_thresholds = (
        np.bincount(grades + 1, grad_upper, len(cutpoints))
        + np.bincount(grades, grad_lower, len(cutpoints))
    )[1:-1]
    grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [np.ones_like(steps[:1]), _sigmoid(steps[1:])]
    )
    return loss, np.concatenate([grad_weights, grad_steps])


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert steps to ascending thresholds. The first is unconstrained, and each later one adds a softplus increment."""
    return np.cumsum(np.concatenate([steps[:1], np.logaddexp(0, steps[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(300):
        if np.abs(gradient).max(initial=0) < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        for _ in range(40):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
