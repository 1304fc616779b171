"""Cumulative-link ordinal regression on sparse features.

The probability of a grade above the k-th is ``sigmoid(x . weights - thresholds[k])``, with one weight
vector shared by all ascending thresholds. With two grades this reduces to logistic regression.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starmart.llm.learning import Parameters, minimise_with_adam, sigmoid

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.15


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


@dataclass(frozen=True)
class OrdinalRegression:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        num_features: int,
        labels: np.ndarray,
        penalty: float,
        balance: bool = False,
    ) -> "OrdinalRegression":
        """Maximise the log-likelihood with an L1 ``penalty`` on the weights.

        With ``balance``, a grade that is ``n`` times rarer than the most frequent gets a sample
        weight of ``sqrt(n)``. Weights are non-negative, and the penalty keeps them sparse. If the
        labels contain only one grade it is always predicted; with no labels, grade 0 is predicted.
        """
        grades, grade_idx, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            return cls(
                grades if len(grades) else np.zeros(1),
                np.zeros(0),
                np.zeros(num_features),
            )
        sample_weights = (
            np.sqrt(counts.max() / counts)[grade_idx]
            if balance
            else np.ones(len(labels))
        )
        counts = np.bincount(grade_idx, sample_weights)
        cumulative_counts = np.cumsum(counts)[:-1]
        prior_logits = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
        # Parameterise the thresholds as the first value plus log gaps so that they stay ordered.
        params = {
            "weights": np.zeros(num_features),
            "first": prior_logits[:1],
            "gaps": np.log(np.diff(prior_logits)),
        }

        def compute_thresholds() -> np.ndarray:
            return np.cumsum([*params["first"], *np.exp(params["gaps"])])

        def compute_gradients() -> Parameters:
            bounds = np.array([-np.inf, *compute_thresholds(), np.inf])
            scores = features.times(params["weights"])
            lower_error = sample_weights * sigmoid(bounds[grade_idx] - scores)
            upper_error = sample_weights * sigmoid(scores - bounds[grade_idx + 1])
            entry_grads = (upper_error - lower_error)[features.rows] * features.values
            threshold_grads = (
                np.bincount(grade_idx, lower_error)[1:]
                - np.bincount(grade_idx, upper_error)[:-1]
            )
            grad_suffix_sums = np.cumsum(threshold_grads[::-1])[::-1]
            gaps = np.exp(params["gaps"])
            gap_barrier = counts[1:-1] * np.exp(-gaps) / -np.expm1(-gaps)
            return {
                "weights": np.bincount(features.columns, entry_grads, num_features)
                + penalty,
                "first": grad_suffix_sums[:1],
                "gaps": (grad_suffix_sums[1:] - gap_barrier) * gaps,
            }

        minimise_with_adam(
            params,
            compute_gradients,
            _TRAINING_STEPS,
            _LEARNING_RATE,
            non_negative="weights",
        )
        return cls(grades, compute_thresholds(), params["weights"])

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the probability of each grade, with shape (rows, grades)."""
        cumulative_probs = sigmoid(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)
