"""Cumulative-link ordinal regression on sparse binary features.

Based on McCullagh, "Regression models for ordinal data" (1980): P(grade >= k) is
`sigmoid(weights @ x - thresholds[k - 1])`. Weights are shared across grades, and thresholds
are increasing.
"""

from dataclasses import dataclass

import numpy as np

from promptaudit.llm.arrays import parent_indices, segment_sums
from promptaudit.llm.fitting import minimize_proximal_adam

TRAINING_STEPS = 300


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model over the sorted training `grades`, with a threshold between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of each grade for rows given as lists of feature indices."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        prob_at_least = _sigmoid(
            segment_sums(self.weights[features], offsets)[:, None] - cutpoints
        )
        return prob_at_least[:, :-1] - prob_at_least[:, 1:]


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    size: int,
    lasso: float,
) -> OrdinalModel:
    """Fit the model by maximum likelihood, with an L1 penalty of strength `lasso` on the weights.

    If the training data has a single grade, the model always predicts it; if it has none, the
    model predicts 0.
    """
    classes, class_ids = np.unique(grades, return_inverse=True)
    if len(classes) < 2:
        constant_grade = classes if len(classes) else np.zeros(1, int)
        return OrdinalModel(constant_grade, np.zeros(size), np.zeros(0))
    row_indices = parent_indices(offsets)

    def decode_thresholds(parameters: np.ndarray) -> np.ndarray:
        """Decode thresholds stored as the first value and log gaps, which keeps them ordered."""
        return np.cumsum(np.append(parameters[size], np.exp(parameters[size + 1 :])))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        cutpoints = np.concatenate([[-np.inf], decode_thresholds(parameters), [np.inf]])
        latent = segment_sums(parameters[features], offsets)
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 500))[class_ids]
        grad_lower = gap_term + _sigmoid(cutpoints[class_ids] - latent)
        grad_upper = -gap_term - _sigmoid(latent - cutpoints[class_ids + 1])
        grad_cutpoints = (
            np.bincount(class_ids, grad_lower)[1:]
            + np.bincount(class_ids, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, np.exp(parameters[size + 1 :])
        )
        return np.append(
            np.bincount(features, -(grad_lower + grad_upper)[row_indices], size),
            grad_gaps,
        )

    penalties = np.append(np.full(size, lasso), np.zeros(len(classes) - 1))
    fitted = minimize_proximal_adam(
        compute_gradient, np.zeros(len(penalties)), TRAINING_STEPS, 0.3, penalties
    )
    return OrdinalModel(classes, fitted[:size], decode_thresholds(fitted))
