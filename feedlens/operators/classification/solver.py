"""A linear SVM solver designed to minimize the number of passes over the data.

`pyspark.ml`'s LinearSVC minimizes the same loss with an optimizer meant for smooth objectives. On
word counts it takes a hundred iterations of one or more passes each, and may still not converge.
It also cannot warm-start from a saved model or share passes between models.

This solver smooths the hinge loss and reduces the smoothing only as needed (Nesterov, "Smooth
minimization of non-smooth functions", 2005). L-BFGS, preconditioned by word frequency, then takes
about ten passes. Every pass also gives a lower bound on the optimal loss, so the solver stops once
the duality gap is within tolerance. This module only handles vectors of the model's size.
"""

import logging
from collections import deque
from collections.abc import Generator, Sequence
from dataclasses import dataclass

import numpy as np

from feedlens.operators.classification.hinge import (
    HingeSums,
    PackedExamples,
    LossRequest,
)

logger = logging.getLogger(__name__)

# Convergence threshold for the duality gap, which bounds how far the loss is from the optimum.
TOLERANCE = 0.003
MAX_PASSES = 300

_INITIAL_SMOOTHING = 0.5
_SMOOTHING_DECAY = 0.3
# Approximate second derivative of the mean loss for a word that occurs once in every example.
_CURVATURE = 0.3
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True, eq=False)
class SvmProblem:
    """Minimize mean hinge loss + strength / 2 * |w - anchor|^2, excluding `skipped_folds`."""

    strength: float
    anchor: np.ndarray | float = 0.0
    skipped_folds: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.strength <= 0:
            raise ValueError("the regularization strength must be positive")


class _Evaluation:
    """The loss, gradient and dual lower bound for a weight vector, computed from one pass."""

    def __init__(
        self, problem: SvmProblem, weights: np.ndarray, sums: HingeSums
    ) -> None:
        n_examples = max(sums.n_examples, 1)
        offset = weights - problem.anchor
        neg_grad = sums.pull / n_examples
        penalty = problem.strength / 2 * _dot(offset, offset)
        self.weights = weights
        self.loss = sums.loss / n_examples + penalty
        self.smoothed_loss = sums.smoothed_loss / n_examples + penalty
        self.gradient = problem.strength * offset - neg_grad
        # The activities are dual feasible, so their dual objective is a lower bound on the loss.
        dual_penalty = _dot(
            neg_grad, problem.anchor + neg_grad / (2 * problem.strength)
        )
        self.lower_bound = sums.activity / n_examples - dual_penalty
        # The duality gap is optimization error, which more steps remove, plus smoothing error.
        optimization_error = _dot(self.gradient, self.gradient) / (2 * problem.strength)
        self.is_too_smooth = 2 * optimization_error < self.loss - self.lower_bound


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose result, unlike with BLAS, is independent of the thread count."""
    return float(np.einsum("i,i", left, right))


def _lbfgs_step(
    gradient: np.ndarray, pairs: Sequence[tuple], scales: np.ndarray
) -> np.ndarray:
    """Compute the L-BFGS step from recent correction pairs (weight delta s, gradient delta y)."""
    step, alphas = -gradient, []
    for s, y in reversed(pairs):
        alphas.append(_dot(s, step) / _dot(s, y))
        step -= alphas[-1] * y
    step *= scales * (
        _dot(*pairs[-1]) / _dot(scales, pairs[-1][1] ** 2) if pairs else _CURVATURE
    )
    for (s, y), alpha in zip(pairs, reversed(alphas), strict=True):
        step += (alpha - _dot(y, step) / _dot(s, y)) * s
    return step


def _propose_weights(
    problem: SvmProblem, frequencies: np.ndarray
) -> Generator[LossRequest, _Evaluation, None]:
    """Yield candidate weights indefinitely, receiving each evaluation through `send`."""
    scales = 1 / (problem.strength + _CURVATURE * frequencies)
    history: deque[tuple] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    smoothing = _INITIAL_SMOOTHING
    skipped_folds = problem.skipped_folds
    curr = yield LossRequest(
        np.zeros_like(scales) + problem.anchor, smoothing, skipped_folds
    )
    while True:
        if curr.is_too_smooth:
            smoothing *= _SMOOTHING_DECAY
            curr = yield LossRequest(curr.weights, smoothing, skipped_folds)
            continue
        step = _lbfgs_step(curr.gradient, history, scales)
        while True:
            trial = yield LossRequest(curr.weights + step, smoothing, skipped_folds)
            expected = -_dot(curr.gradient, step)
            actual = curr.smoothed_loss - trial.smoothed_loss
            if actual >= 1e-4 * expected:
                break
            # Insufficient decrease (Armijo condition): backtrack using quadratic interpolation.
            step = step * max(0.1, expected / (2 * (expected - actual)))
        gradient_delta = trial.gradient - curr.gradient
        if _dot(step, gradient_delta) > 0:
            history.append((step, gradient_delta))
        curr = trial


def minimize(
    examples: PackedExamples, problems: Sequence[SvmProblem]
) -> list[np.ndarray]:
    """Return the best weights for each problem. All unconverged problems share each pass."""
    optimizers = {
        problem: _propose_weights(problem, examples.frequencies) for problem in problems
    }
    requests = {problem: next(optimizer) for problem, optimizer in optimizers.items()}
    best: dict[SvmProblem, _Evaluation] = {}
    lower_bounds = dict.fromkeys(problems, 0.0)
    for _ in range(MAX_PASSES):
        hinge_sums = examples.measure(list(requests.values()))
        for problem, sums in zip(list(requests), hinge_sums, strict=True):
            evaluation = _Evaluation(problem, requests[problem].weights, sums)
            best[problem] = min(
                best.get(problem, evaluation), evaluation, key=lambda e: e.loss
            )
            lower_bounds[problem] = max(lower_bounds[problem], evaluation.lower_bound)
            if best[problem].loss - lower_bounds[problem] <= TOLERANCE:
                del requests[problem]
            else:
                requests[problem] = optimizers[problem].send(evaluation)
        if not requests:
            break
    for problem in requests:
        gap = best[problem].loss - lower_bounds[problem]
        logger.warning(
            "after %d passes, the loss may be %.3g above the least", MAX_PASSES, gap
        )
    return [best[problem].weights for problem in problems]
