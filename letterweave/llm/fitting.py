"""L-BFGS optimiser for small models with smooth convex loss functions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 12


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``loss_fn`` returns the loss and its gradient."""
    x, (loss, gradient) = x0, loss_fn(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for x_delta, grad_delta in reversed(history):
            alphas.append(x_delta @ direction / (x_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = direction * scale
        for (x_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + x_delta * (
                alpha - grad_delta @ direction / (x_delta @ grad_delta)
            )

        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        grad_delta = trial[1] - gradient
        x, (loss, gradient) = x + direction, trial
        if direction @ grad_delta < 1e-9:
            break
        history.append((direction, grad_delta))
        scale = direction @ grad_delta / (grad_delta @ grad_delta)
    return x
