"""Fit a cumulative-link (proportional odds) model, which MLlib lacks, to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix storing the ``columns`` and ``values`` of non-zero entries in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        starts = (np.cumsum(self.lengths) - self.lengths)[non_empty]
        sums[non_empty] = np.add.reduceat(
            weights.take(self.columns) * self.values, starts
        )
        return sums

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.values, self.width
        )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by penalized maximum likelihood.

    Every level from 0 to the maximum must occur in ``levels``.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(features.width), log_odds[:1], np.log(np.diff(log_odds))]
    )
    # Every example contributes to the threshold gradients, so rescale them to take smaller steps.
    scale = np.ones(len(initial_params))
    scale[features.width :] = 10 / np.sqrt(len(levels))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = penalized_loss(params * scale, features, levels, penalty)
        return loss, gradient * scale

    weights, threshold_params = np.split(
        minimize(objective, initial_params / scale) * scale, [features.width]
    )
    return (
        weights,
        _decode_thresholds(threshold_params) + features.times(weights).mean(),
    )


def penalized_loss(
    params: np.ndarray, features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the ridge-penalized negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the log gaps between consecutive
    thresholds, which keeps the thresholds ordered. Thresholds are relative to the mean latent
    value; without this centering, every weight update would shift them all and slow convergence.
    """
    weights = params[: features.width]
    threshold_params = params[features.width :]
    bounds = np.concatenate([[-np.inf], _decode_thresholds(threshold_params), [np.inf]])
    latent = features.times(weights)
    latent -= latent.mean()
    lower = bounds[levels] - latent
    upper = bounds[levels + 1] - latent

    # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
    log_cdf_upper = -np.logaddexp(0, -upper)
    log_sf_lower = -np.logaddexp(0, lower)
    gap_factor = -np.expm1(lower - upper)
    loss = (
        penalty / 2 * (weights @ weights)
        - (log_cdf_upper + log_sf_lower + np.log(gap_factor)).sum()
    )

    grad_upper = np.expm1(log_cdf_upper) - (1 / gap_factor - 1)
    grad_lower = -np.expm1(log_sf_lower) + (1 / gap_factor - 1)
    grad_bounds = np.bincount(levels + 1, grad_upper) + np.bincount(
        levels, grad_lower, len(bounds)
    )
    grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.exp(threshold_params[1:])]
    )
    grad_latent = -(grad_upper + grad_lower)
    grad_weights = penalty * weights + features.transposed_times(
        grad_latent - grad_latent.mean()
    )
    return float(loss), np.concatenate([grad_weights, grad_threshold_params])


def minimize(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking until the improvement over ten steps is within tolerance."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=_HISTORY_SIZE)
    while recent_losses[0] - loss > _TOLERANCE * max(loss, 1) and gradient.any():
        recent_losses.append(loss)
        step = -_inverse_hessian_times(gradient, history)
        with np.errstate(all="ignore"):
            # Use `not <=` so that a step that overflows to a NaN loss is also halved.
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )
