"""Cumulative-link (proportional odds) regression on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class CumulativeLinkModel:
    """P(grade > grades[k]) = sigmoid(features . weights - thresholds[k]), thresholds ascending."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        labels: np.ndarray,
        l1_penalty: float = 0.2,
        l2_penalty: float = 0.1,
    ) -> CumulativeLinkModel:
        """Fit by maximum likelihood with elastic-net regularization, using projected Adam.

        Weights are constrained to be non-negative. A feature can only raise the grade, so padding
        offensive text with harmless text cannot get it past the filter.
        """
        grades, label_indices, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        cumulative_probs = counts.cumsum()[:-1] / len(labels)
        num_features = features.shape[1]
        parameters = np.concatenate(
            (np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs)))
        )
        weights = parameters[:num_features]
        thresholds = parameters[num_features:]
        min_gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, _TRAINING_STEPS + 1):
            score_grad, threshold_grad = _compute_gradients(
                features.times(weights), label_indices, thresholds
            )
            weight_grad = (
                features.transposed_times(score_grad)
                + l1_penalty
                + l2_penalty * weights
            )
            gradient = np.concatenate((weight_grad, threshold_grad))
            first_moment += (gradient - first_moment) * max(0.1, 1 / step)
            second_moment += (gradient**2 - second_moment) * max(0.05, 1 / step)
            parameters -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
            weights[:] = np.maximum(weights, 0)
            thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
        return cls(grades, weights, thresholds)

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        scores = features.times(self.weights)
        return np.diff(
            _sigmoid(_pad_thresholds(self.thresholds) - scores[:, None]), axis=1
        )


def _compute_gradients(
    scores: np.ndarray, label_indices: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = _pad_thresholds(thresholds)
    lower_cdf = _sigmoid(cutpoints[label_indices] - scores)
    upper_cdf = _sigmoid(cutpoints[label_indices + 1] - scores)
    # Avoid dividing by upper_cdf - lower_cdf, which approaches zero for badly misclassified rows.
    gap_term = 1 / np.expm1(np.diff(cutpoints))[label_indices]
    upper_grad = np.bincount(
        label_indices + 1, upper_cdf - 1 - gap_term, len(cutpoints)
    )
    lower_grad = np.bincount(label_indices, lower_cdf + gap_term, len(cutpoints))
    return 1 - lower_cdf - upper_cdf, (upper_grad + lower_grad)[1:-1]


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate(([-np.inf], thresholds, [np.inf]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
