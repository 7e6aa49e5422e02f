"""L-BFGS optimiser for the small convex models in this package."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    l2_penalty: float,
    max_steps: int,
) -> np.ndarray:
    """Minimise ``loss + l2_penalty / 2 * ||weights||^2`` with L-BFGS, starting from zero weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(weights)
        return (
            loss + l2_penalty / 2 * _dot(weights, weights),
            gradient + l2_penalty * weights,
        )

    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        if -_dot(gradient, step) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid multithreaded BLAS: its summation order varies by machine, so fits would not be reproducible.
    return float((left * right).sum())
