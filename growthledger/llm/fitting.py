"""Minimize smooth loss functions and calibrate raw scores as probabilities."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 8


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Find the minimizer of a convex `objective` using L-BFGS. The objective must return its value and gradient.

    Stops when the total relative improvement over the last few steps falls below `tolerance`.
    """
    point = initial_point
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=4)
    while recent_losses[0] - loss > tolerance * max(abs(loss), 1) and gradient.any():
        direction = -_newton_step(gradient, history)
        step_size = 1.0
        while (trial := objective(point + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * (gradient @ direction):
            step_size /= 2
        step = step_size * direction
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        recent_losses.append(loss)
        point, (loss, gradient) = point + step, trial
    return point


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    estimate, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ estimate / (step @ grad_delta))
        estimate -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    estimate *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        estimate += (alphas.pop() - grad_delta @ estimate / (step @ grad_delta)) * step
    return estimate


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    ridge: float = 0.01,
) -> np.ndarray:
    """Fit logistic regression coefficients, given the positive and negative counts for each row of `features`.

    The ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        loss = positives @ np.logaddexp(0, -log_odds) + negatives @ np.logaddexp(
            0, log_odds
        )
        residuals = (positives + negatives) * sigmoid(log_odds) - positives
        return (
            loss + ridge / 2 * (coefficients @ coefficients),
            residuals @ features + ridge * coefficients,
        )

    return minimize(objective, np.zeros(features.shape[1]))
