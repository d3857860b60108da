"""Driver-side L-BFGS for a loss computed on the cluster. Only model-sized vectors are held here.

The constants match MLlib's, so both optimizers take the same steps.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Maps weights to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6

# Strong Wolfe constants (sufficient decrease, curvature) and iteration limit per line search phase.
_ENOUGH_FALL, _FLAT_ENOUGH = 1e-4, 0.9
_MAX_LINE_SEARCH_ITERATIONS = 10


class OptimizerState(NamedTuple):
    """Weights with the loss and gradient evaluated at them."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _LineSearchPoint(NamedTuple):
    step: float
    slope: float
    point: OptimizerState


def minimize_lbfgs(
    objective: Objective, state: OptimizerState, max_iter: int
) -> OptimizerState:
    """Run up to `max_iter` L-BFGS iterations, stopping early if the loss stops improving."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([math.inf], maxlen=_LOSS_HISTORY_SIZE)
    n_iter = 0
    min_improvement = _TOLERANCE * state.loss
    while n_iter < max_iter and max(losses) - state.loss > min_improvement:
        if np.linalg.norm(state.gradient) <= max(_TOLERANCE * state.loss, 1e-8):
            break
        direction = _compute_search_direction(state.gradient, history)
        next_state = _line_search(
            objective, state, direction, 1 if n_iter else 1 / np.linalg.norm(direction)
        )
        if next_state:
            history.append(
                (
                    next_state.weights - state.weights,
                    next_state.gradient - state.gradient,
                )
            )
            losses.append(next_state.loss)
            state, n_iter = next_state, n_iter + 1
        elif history:
            history.clear()
        else:
            break
    return state


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    objective: Objective, start: OptimizerState, direction: np.ndarray, step: float
) -> OptimizerState | None:
    """Run a strong Wolfe line search: grow the step to bracket a minimum, then zoom in on it."""
    initial_slope = start.gradient @ direction
    low = _LineSearchPoint(0.0, initial_slope, start)

    def evaluate_step(step: float) -> _LineSearchPoint:
        weights = start.weights + step * direction
        state = OptimizerState(weights, *objective(weights))
        return _LineSearchPoint(step, state.gradient @ direction, state)

    def violates_armijo(trial: _LineSearchPoint) -> bool:
        return trial.point.loss > start.loss + _ENOUGH_FALL * trial.step * initial_slope

    for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
        trial = evaluate_step(step)
        if violates_armijo(trial) or (low.step and trial.point.loss >= low.point.loss):
            high = trial
            break
        if abs(trial.slope) <= _FLAT_ENOUGH * abs(initial_slope):
            return trial.point
        if trial.slope >= 0:
            low, high = trial, low
            break
        low, step = trial, step * 1.5
    else:
        return None

    for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
        trial = evaluate_step(
            _interpolate_cubic_step(low, high)
            if low.step <= high.step
            else _interpolate_cubic_step(high, low)
        )
        if violates_armijo(trial) or trial.point.loss >= low.point.loss:
            high = trial
        elif abs(trial.slope) <= _FLAT_ENOUGH * abs(initial_slope):
            return trial.point
        else:
            low, high = trial, (
                low if trial.slope * (high.step - low.step) >= 0 else high
            )
    return None


def _interpolate_cubic_step(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant, clamped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.point.loss - left.point.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0.0))
    fraction_from_right = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(fraction_from_right, 0.1, 0.9)
