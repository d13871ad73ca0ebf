"""Fit many cross-validation models jointly, sharing each pass over the training data.

Fitted separately, each model would reload the examples and scan them on every iteration. Here one
Spark job computes the next gradient for all active fits, so a hyperparameter search takes as many
passes as its slowest fit. The resulting models match those from each learner's own ``fit``.
"""

import math
from collections import deque
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from linksieve.functions.labels import BENIGN, MALICIOUS
from linksieve.operators.blocks import (
    TrainingBlocks,
    Loss,
    LossRequest,
    hinge_loss,
    log_loss,
)
from linksieve.operators.learners import (
    Learner,
    LinearSvm,
    LogisticRegression,
    NaiveBayes,
)

# Cap on the total coefficients in a batch of fits, to bound memory with a large vocabulary.
_MAX_COEFFICIENTS_PER_BATCH = 2**20
# Variance below this fraction of the mean square is rounding noise: the feature is constant.
_NOISE_THRESHOLD = 1e-11
# Gradient norm at convergence, relative to the objective. Looser values can reorder close margins.
_GRADIENT_TOLERANCE = 1e-7
# Near the minimum, objectives differ only by rounding error, so line search relies on the gradient.
_ROUNDING_TOLERANCE = 1e-13

# L-BFGS and line search settings, matching MLlib.
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_STEPS = 19
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_STEP_GROWTH_FACTOR = 2.1

# A coroutine that yields loss requests, receives each total loss and gradient, and returns a result.
type _Probing[Result] = Generator[LossRequest, tuple[float, np.ndarray], Result]


class _OptimizerState(NamedTuple):
    """Standardized coefficients (``place``) and the objective evaluated at them.

    ``gradient`` excludes the L1 penalty; ``slope`` is the pseudo-gradient, which includes it.
    """

    place: np.ndarray
    value: float
    gradient: np.ndarray
    slope: np.ndarray


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``@``, whose threading overhead dominates on short vectors."""
    return float(np.einsum("i,i", left, right))


@dataclass(eq=False)
class _Objective:
    """Regularized mean loss, excluding the held-out fold.

    Features are centered and scaled to unit sample standard deviation.
    """

    loss: Loss
    held_out: int
    moments: np.ndarray
    reg_param: float
    elastic_net: float = 0.0

    def __post_init__(self) -> None:
        if not (self.reg_param >= 0 and 0 <= self.elastic_net <= 1):
            raise ValueError(
                f"invalid penalty {self.reg_param} with L1 share {self.elastic_net}"
            )
        sums, sum_squares = self.moments.sum(axis=1)
        self.n_rows = sums[-1]
        self.means = np.append(sums[:-1] / self.n_rows, 0)
        squared_deviations = sum_squares - sums * self.means
        has_variance = squared_deviations > _NOISE_THRESHOLD * sum_squares
        self.scales = np.zeros_like(squared_deviations)
        self.scales[has_variance] = np.sqrt(
            (self.n_rows - 1) / squared_deviations[has_variance]
        )
        self.scales[-1] = 1
        penalties = np.append(np.full(len(sums) - 1, self.reg_param), 0)
        self.l1, self.l2 = penalties * self.elastic_net, penalties * (
            1 - self.elastic_net
        )

    def coefficients(self, weights: np.ndarray) -> np.ndarray:
        coefficients = weights * self.scales
        coefficients[-1] -= _dot(coefficients, self.means)
        return coefficients

    def at(self, weights: np.ndarray) -> _Probing[_OptimizerState]:
        loss, raw_grad = yield LossRequest(
            self.loss, self.held_out, self.coefficients(weights)
        )
        value = (
            loss / self.n_rows
            + _dot(self.l2, weights**2) / 2
            + _dot(self.l1, np.abs(weights))
        )
        gradient = (
            raw_grad - raw_grad[-1] * self.means
        ) * self.scales / self.n_rows + self.l2 * weights
        l1_subgradient = np.where(
            weights == 0,
            np.clip(-gradient, -self.l1, self.l1),
            self.l1 * np.sign(weights),
        )
        return _OptimizerState(weights, value, gradient, gradient + l1_subgradient)


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / _dot(grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction


def _minimize(
    objective: _Objective, intercept: float, max_iterations: int, cautious: bool
) -> _Probing[np.ndarray]:
    """Minimize with L-BFGS. L1-penalized coefficients cannot cross zero within a step (OWL-QN).

    An SVM stops before convergence, so its model depends on the optimization path. ``cautious``
    reproduces MLlib's path: initial step sizes are small, and no coefficient may cross zero or
    move in an ascent direction.
    """
    if max_iterations < 0:
        raise ValueError(f"max_iterations must not be negative, got {max_iterations}")
    has_l1 = objective.l1 > 0
    state = yield from objective.at(np.append(np.zeros(len(has_l1) - 1), intercept))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = [state.value]
    for iteration in range(max_iterations):
        grad_norm = math.sqrt(_dot(state.slope, state.slope))
        improvement = (
            losses[-_CONVERGENCE_WINDOW] - state.value
            if iteration >= _CONVERGENCE_WINDOW
            else math.inf
        )
        if (
            grad_norm <= _GRADIENT_TOLERANCE * state.value
            or improvement <= _TOLERANCE * losses[0]
        ):
            break
        direction = _lbfgs_direction(state.slope, history)
        direction[
            (cautious | has_l1 & (state.place == 0)) & (direction * state.slope >= 0)
        ] = 0
        initial_slope = _dot(direction, state.slope)
        step_size = 0.5 if cautious else 1.0
        shrink_factor = 0.5
        if cautious and not iteration:
            step_size, shrink_factor = 0.05 / grad_norm, 0.1

        for _ in range(_MAX_LINE_SEARCH_STEPS):
            weights = state.place + step_size * direction
            weights[(cautious | has_l1) & (weights * state.place < 0)] = 0
            candidate = yield from objective.at(weights)
            slope = _dot(direction, candidate.slope)
            fails_armijo = (
                candidate.value
                > state.value
                + _WOLFE_C1 * step_size * initial_slope
                + _ROUNDING_TOLERANCE
            )
            if fails_armijo or slope > -_WOLFE_C2 * initial_slope:
                step_size *= shrink_factor
            elif slope < _WOLFE_C2 * initial_slope:
                step_size *= _STEP_GROWTH_FACTOR
            else:
                break

        step = candidate.place - state.place
        grad_delta = np.where(
            has_l1 & (step == 0), 0, candidate.gradient - state.gradient
        )
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        state = candidate
        losses.append(state.value)
    return objective.coefficients(state.place)


def _naive_bayes_coefficients(sums: np.ndarray, smoothing: float) -> np.ndarray:
    if not smoothing >= 0:
        raise ValueError(f"smoothing must not be negative, got {smoothing}")
    smoothed = sums + smoothing
    log_params = np.log(smoothed)
    log_params[:, :-1] -= np.log(smoothed[:, :-1].sum(axis=1, keepdims=True))
    return log_params[MALICIOUS] - log_params[BENIGN]


def _fit_coefficients(
    learner: Learner, held_out: int, moments: np.ndarray
) -> _Probing[np.ndarray]:
    sums, _ = moments
    if isinstance(learner, NaiveBayes):
        return _naive_bayes_coefficients(sums, learner.smoothing)
    if isinstance(learner, LinearSvm):
        objective = _Objective(hinge_loss, held_out, moments, learner.reg_param)
        return (
            yield from _minimize(objective, 0.0, learner.max_iterations, cautious=True)
        )
    objective = _Objective(
        log_loss, held_out, moments, learner.reg_param, learner.elastic_net
    )
    log_odds = math.log(sums[MALICIOUS, -1] / sums[BENIGN, -1])
    return (
        yield from _minimize(
            objective, log_odds, learner.max_iterations, cautious=False
        )
    )


def supports_joint_fit(learner: Learner) -> bool:
    """Return whether the learner's exact type is supported; a subclass may override ``fit``."""
    return type(learner) in (LogisticRegression, LinearSvm, NaiveBayes)


def fit_jointly(
    blocks: TrainingBlocks, trials: Sequence[tuple[Learner, int]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Fit each (learner, held-out fold) trial, yielding its index and coefficients on completion."""
    if not trials:
        return
    fold_moments = blocks.moments()
    train_moments = {
        fold: sum(fold_moments[other] for other in fold_moments if other != fold)
        for fold in fold_moments
    }
    for batch in batched(
        enumerate(trials), max(1, _MAX_COEFFICIENTS_PER_BATCH // blocks.width)
    ):
        fits = {
            index: _fit_coefficients(learner, fold, train_moments[fold])
            for index, (learner, fold) in batch
        }
        responses = dict.fromkeys(fits)
        while responses:
            requests = {}
            for index, response in responses.items():
                try:
                    requests[index] = fits[index].send(response)
                except StopIteration as stop:
                    yield index, stop.value
            losses = blocks.losses(list(requests.values())) if requests else []
            responses = dict(zip(requests, losses, strict=True))
