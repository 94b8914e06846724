"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and ordered thresholds divide the score range into grades:
``P(grade > grades[k]) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass

import numpy as np

from tracklake.llm.optimize import minimize, sigmoid
from tracklake.llm.ragged import SparseMatrix


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with ascending ``grades``, their ``thresholds`` and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseMatrix, ratings: np.ndarray, penalty: float
    ) -> "OrdinalModel":
        """Maximise the log-likelihood of ``ratings`` minus the L2 term ``penalty / 2 * ||w||^2``.

        The gaps between thresholds are fitted in log space, which keeps the thresholds ordered.
        """
        grades, labels = np.unique(ratings, return_inverse=True)
        n_thresholds = len(grades) - 1
        if n_thresholds < 1:
            return cls(grades, np.zeros(0), np.zeros(features.shape[1]))

        def compute_thresholds(params: np.ndarray) -> np.ndarray:
            return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[n_thresholds:]
            edges = np.array([-np.inf, *compute_thresholds(params), np.inf])
            score = features.times(weights)
            p_at_least = sigmoid(score - edges[labels])
            p_above = sigmoid(score - edges[labels + 1])
            likelihood = np.maximum(p_at_least - p_above, 1e-300)
            grad_lower = p_at_least * (1 - p_at_least) / likelihood
            grad_upper = -p_above * (1 - p_above) / likelihood
            grad_thresholds = (
                np.bincount(labels, grad_lower)[1:]
                + np.bincount(labels, grad_upper)[:-1]
            )
            grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
                1,
                *np.exp(params[1:n_thresholds]),
            ]
            grad_weights = penalty * weights - features.transposed_times(
                grad_lower + grad_upper
            )
            loss = penalty / 2 * weights @ weights - np.log(likelihood).sum()
            return loss, np.concatenate([grad_gaps, grad_weights])

        best_params = minimize(
            objective, np.zeros(n_thresholds + features.shape[1]), steps=60
        )
        return cls(grades, compute_thresholds(best_params), best_params[n_thresholds:])

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Predict the probability of each grade for every row."""
        edges = np.array([-np.inf, *self.thresholds, np.inf])
        return -np.diff(sigmoid(features.times(self.weights)[:, None] - edges))
