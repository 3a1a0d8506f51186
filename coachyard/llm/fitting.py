"""Smooth convex loss minimisation for small classifiers fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    steps: int = 60,
) -> np.ndarray:
    """Run L-BFGS from the zero vector. ``loss_fn`` must return the loss and its gradient."""
    params = np.zeros(num_params)
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(steps):
        step = _compute_search_direction(gradient, history)
        if -(gradient @ step) < 1e-9:
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)) * step
        )
    return direction
