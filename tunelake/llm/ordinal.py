"""Cumulative-link (proportional odds) regression on sparse features.

A row's score is the weighted sum of its features. The cumulative probability of the k-th grade is
the logistic function of the k-th threshold minus the score, so all thresholds share the weights.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelake.llm.arrays import counts_to_offsets

log = logging.getLogger(__name__)

_L2_PENALTY = 0.01
_MAX_NEW_FEATURES = 200
_MOST_STEPS, _MOST_SWEEPS = 30, 25
_TOLERANCE = 0.01
_EPSILON = 1e-12


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending `grades` separated by `thresholds`, and fitted `weights` for sorted `features`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(
        self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, num_rows: int
    ):
        """Score `num_rows` sparse rows, where row `rows[i]` has `values[i]` for `features[i]`."""
        if not len(self.features):
            return np.zeros(num_rows)
        indices = np.searchsorted(self.features, features) % len(self.features)
        is_known = self.features[indices] == features
        return np.bincount(
            rows[is_known], self.weights[indices[is_known]] * values[is_known], num_rows
        )

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each score."""
        return np.diff(_logistic(_pad_thresholds(self.thresholds) - scores[:, None]))


def fit_ordinal(examples: pa.Table, penalty: float) -> OrdinalModel:
    """Fit a model to rows containing a `grade` and lists of distinct `features` and their `values`.

    Uses maximum likelihood with an L1 `penalty`, which keeps most weights at zero. Coordinate
    descent therefore runs on a small active set, adding the features with the largest gradient
    magnitude until no other weight would become nonzero. Logs a warning if the iteration limit is
    reached first. For empty input, the only grade is 0.
    """
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        empty = np.zeros(0)
        return OrdinalModel(grades if len(grades) else np.zeros(1), empty, empty, empty)

    matrix = _SparseFeatureMatrix(examples)
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = _pad_thresholds(np.log(cumulative_probs / (1 - cumulative_probs)))
    weights = np.zeros(len(matrix.names))
    scores = np.zeros(len(ranks))
    for _ in range(_MOST_STEPS):
        abs_gradients = np.abs(
            matrix.column_sums(_loss_derivatives(thresholds, ranks, scores)[0])
        ) * (weights == 0)
        candidates = np.argsort(-abs_gradients, kind="stable")[:_MAX_NEW_FEATURES]
        new_features = candidates[
            abs_gradients[candidates] > penalty * (1 + _TOLERANCE)
        ]
        if not len(new_features):
            break
        active_set = np.concatenate([new_features, np.flatnonzero(weights)])
        columns = matrix.columns(active_set)
        for _ in range(_MOST_SWEEPS):
            previous_weights = weights[active_set]
            for column, (rows, values) in zip(active_set, columns):
                gradients, hessians = _loss_derivatives(
                    thresholds, ranks[rows], scores[rows]
                )
                step = _newton_step(
                    weights[column], gradients @ values, hessians @ values**2, penalty
                )
                scores[rows] += step * values
                weights[column] += step
            _refit_thresholds(thresholds, ranks, scores)
            if np.abs(weights[active_set] - previous_weights).max() < _TOLERANCE:
                break
    else:
        log.warning(
            "the ordinal fit ended unconverged; a higher penalty needs fewer steps"
        )

    selected = np.flatnonzero(weights)
    selected = selected[np.argsort(matrix.names[selected])]
    return OrdinalModel(
        grades, thresholds[1:-1], matrix.names[selected], weights[selected]
    )


class _SparseFeatureMatrix:
    """Sparse matrix with one row per example and one column per feature in `names`."""

    def __init__(self, examples: pa.Table):
        encoded = (
            pc.list_flatten(examples["features"]).combine_chunks().dictionary_encode()
        )
        self.names = encoded.dictionary.to_numpy()
        self._columns = encoded.indices.to_numpy()
        self._values = pc.list_flatten(examples["values"]).to_numpy()
        self._bounds = counts_to_offsets(
            pc.list_value_length(examples["features"]).to_numpy()
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.names))
        for weight, start, end in zip(row_weights, self._bounds, self._bounds[1:]):
            sums[self._columns[start:end]] += weight * self._values[start:end]
        return sums

    def columns(
        self, column_indices: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each requested column."""
        is_selected = np.zeros(len(self.names), bool)
        is_selected[column_indices] = True
        positions = np.flatnonzero(is_selected[self._columns])
        positions = positions[np.argsort(self._columns[positions], kind="stable")]
        rows = np.searchsorted(self._bounds, positions, "right") - 1
        values = self._values[positions].astype(float)
        starts, ends = (
            self._columns[positions].searchsorted(column_indices, side)
            for side in ("left", "right")
        )
        return [
            (rows[start:end], values[start:end]) for start, end in zip(starts, ends)
        ]


def _loss_derivatives(
    thresholds: np.ndarray, ranks: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's loss with respect to its score."""
    lower = _logistic(thresholds[ranks] - scores)
    upper = _logistic(thresholds[ranks + 1] - scores)
    return 1 - upper - lower, upper * (1 - upper) + lower * (1 - lower)


def _newton_step(
    weight: float, gradient: float, hessian: float, penalty: float
) -> float:
    """Return a weight's proximal Newton step, clipped to [-1, 1] in case of a nearly flat loss."""
    scaled_target = hessian * weight - gradient
    new_weight = (
        np.sign(scaled_target)
        * max(abs(scaled_target) - penalty, 0)
        / (hessian + _L2_PENALTY)
    )
    return min(max(new_weight - weight, -1), 1)


def _refit_thresholds(
    thresholds: np.ndarray, ranks: np.ndarray, scores: np.ndarray
) -> None:
    """Apply one Fisher scoring step to each threshold, in place.

    A threshold moves at most halfway to its neighbor, which preserves their order.
    """
    for k in range(1, len(thresholds) - 1):
        lower, current, upper = (
            _logistic(threshold - scores) for threshold in thresholds[k - 1 : k + 2]
        )
        density = current * (1 - current)
        ratio_below = density / (current - lower + _EPSILON)
        ratio_above = density / (upper - current + _EPSILON)
        gradient = ratio_below[ranks == k - 1].sum() - ratio_above[ranks == k].sum()
        step = np.clip(
            gradient / ((density * (ratio_below + ratio_above)).sum() + _EPSILON), -1, 1
        )
        max_decrease, max_increase = np.diff(thresholds[k - 1 : k + 2]) / 2
        thresholds[k] += np.clip(step, -max_decrease, max_increase)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
