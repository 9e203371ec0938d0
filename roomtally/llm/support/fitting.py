"""Utilities for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy for targets in [0, 1] and its gradient with respect to logits."""
    return np.sum(np.logaddexp(0, logits) - targets * logits), sigmoid(logits) - targets


def minimize_lbfgs(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS.

    Stops after three consecutive steps with a relative improvement of at most ``tolerance``.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    stalled_steps = 0
    while stalled_steps < 3:
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while new_loss > loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        stalled_steps = (
            0 if loss - new_loss > tolerance * max(abs(loss), 1) else stalled_steps + 1
        )
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
