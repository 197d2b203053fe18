"""Cumulative-link (proportional odds) regression with sparse weights.

A grade is at most ``j`` with probability ``sigmoid(thresholds[j] - score)`` (McCullagh, 1980). All
grades share a single linear score. The gaps between thresholds are fitted in log space, which keeps
the thresholds increasing.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# A small L2 penalty keeps the thresholds finite when a grade is missing from the training examples.
THRESHOLD_RIDGE = 1e-3

LBFGS_HISTORY_SIZE = 10

BLOCK_ROWS = 512


class SparseRows(NamedTuple):
    """A row-major sparse matrix: non-zero ``values``, their ``columns`` and per-row counts (``sizes``)."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def blocks(self) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield blocks of rows as views, so that no operation copies the whole matrix."""
        end = 0
        for start_row in range(0, len(self.sizes), BLOCK_ROWS):
            rows = slice(start_row, start_row + BLOCK_ROWS)
            entries = slice(end, end := end + self.sizes[rows].sum())
            yield rows, SparseRows(
                self.sizes[rows], self.columns[entries], self.values[entries]
            )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        row_offsets = np.cumsum(self.sizes) - self.sizes
        return np.add.reduceat(weights.take(self.columns) * self.values, row_offsets)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_cumulative_link(
    examples: SparseRows,
    grades: np.ndarray,
    levels: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ``levels - 1`` thresholds by maximum likelihood with an L1 penalty.

    Every example must have at least one entry.
    """
    num_features = examples.columns.max() + 1
    blocks = list(examples.blocks())

    def to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [threshold_params[0], *np.exp(threshold_params[1:].clip(-20, 20))]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        threshold_params = params[num_features:]
        scores = np.concatenate([block.times(weights) for _, block in blocks])
        cutpoints = np.array([-np.inf, *to_thresholds(threshold_params), np.inf])
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        gaps = np.diff(cutpoints)
        # sigmoid(upper) - sigmoid(lower) = gap_factor * sigmoid(upper) * sigmoid(-lower)
        gap_factor = -np.expm1(-gaps[grades])
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = sigmoid(upper) - 1 / gap_factor

        grad_weights = np.zeros(num_features)
        for rows, block in blocks:
            grad_entries = (
                np.repeat(-grad_lower[rows] - grad_upper[rows], block.sizes)
                * block.values
            )
            grad_weights += np.bincount(block.columns, grad_entries, num_features)
        grad_cutpoints = np.bincount(grades, grad_lower, levels)[1:]
        grad_cutpoints += np.bincount(grades, grad_upper, levels)[:-1]
        grad_threshold_params = (
            np.cumsum(grad_cutpoints[::-1])[::-1] * [1, *gaps[1:-1]]
            + THRESHOLD_RIDGE * threshold_params
        )
        gradient = np.concatenate([grad_weights, grad_threshold_params])
        return (
            loss + THRESHOLD_RIDGE * (threshold_params @ threshold_params) / 2,
            gradient,
        )

    penalties = np.concatenate([np.full(num_features, penalty), np.zeros(levels - 1)])
    fitted_params = _minimise_owlqn(loss_and_gradient, penalties, iterations)
    return fitted_params[:num_features], to_thresholds(fitted_params[num_features:])


def _minimise_owlqn(
    smooth_loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalties: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise ``smooth_loss(x) + penalties @ abs(x)`` with OWL-QN (Andrew and Gao, 2007)."""
    x = np.zeros(len(penalties))
    loss, gradient = smooth_loss(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        pseudo_gradient_at_zero = gradient - gradient.clip(-penalties, penalties)
        pseudo_gradient = np.where(
            x == 0, pseudo_gradient_at_zero, gradient + penalties * np.sign(x)
        )
        active_indices = np.flatnonzero(pseudo_gradient)
        direction = np.zeros(len(x))
        active_history = [
            (step[active_indices], grad_diff[active_indices])
            for step, grad_diff in history
        ]
        direction[active_indices] = _lbfgs_direction(
            pseudo_gradient[active_indices], active_history
        )
        orthant = np.where(x == 0, -pseudo_gradient, x) * penalties
        for step_size in 0.5 ** np.arange(30):
            trial = x + step_size * direction
            trial[trial * orthant < 0] = 0
            trial_loss, trial_gradient = smooth_loss(trial)
            trial_loss += penalties @ np.abs(trial)
            if trial_loss < loss + 1e-4 * min(pseudo_gradient @ (trial - x), 0):
                break
        else:
            break
        history.append((trial - x, trial_gradient - gradient))
        x = trial
        loss = trial_loss
        gradient = trial_gradient
    return x


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from previous steps and their gradient differences."""
    curvature_pairs = [
        (step, grad_diff) for step, grad_diff in history if step @ grad_diff > 1e-12
    ]
    if not curvature_pairs:
        return -gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(curvature_pairs):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = curvature_pairs[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in curvature_pairs:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
