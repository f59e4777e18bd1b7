"""Numerical optimisation utilities for the classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_SMALLEST_STEP = 1e-10
_TOLERANCE = 1e-7


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(log_sigmoid(values))


def log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS threads, which stall when Spark saturates the CPU."""
    return np.einsum("i,i", a, b)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS. The objective must return its value and gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * dot(
                gradient, direction
            ):
                break
            if (step_size := step_size / 2) < _SMALLEST_STEP:
                return params
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement < _TOLERANCE:
            break
        if dot(step, gradient_delta) > 0:
            history.append((step, gradient_delta, dot(step, gradient_delta)))
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(dot(step, vector) / curvature)
        vector = vector - alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        vector = vector * (curvature / dot(gradient_delta, gradient_delta))
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - dot(gradient_delta, vector) / curvature) * step
    return vector
