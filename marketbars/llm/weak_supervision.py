"""Weak supervision from noisy labeler votes, without ground truth (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

# Priors as pseudo-counts: 8 of 10 votes per labeler are correct, and 5 of 10 examples are positive.
_PRIOR_PSEUDO_COUNT = 10
_PRIOR_RELIABILITY = 0.8
# Clip estimates so that no labeler is perfect or worse than chance, and no prior is degenerate.
_RELIABILITY_RANGE = (0.5, 0.99)
_CLASS_PRIOR_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and each class's positive rate."""

    reliabilities: np.ndarray
    shares: np.ndarray

    def posterior(self, votes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the probability each example is positive, assuming independent labeler errors."""
        return sigmoid(
            votes @ _logit(self.reliabilities) + _logit(self.shares)[classes]
        )


def fit_label_model(
    votes: np.ndarray,
    classes: np.ndarray,
    counts: np.ndarray,
    n_classes: int,
    steps: int = 200,
) -> LabelModel:
    """Fit by expectation-maximisation over distinct vote patterns (1, 0, -1) and their counts."""
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_RELIABILITY), np.full(n_classes, 0.5)
    )
    n_votes = counts @ (votes != 0) + _PRIOR_PSEUDO_COUNT
    n_examples = np.bincount(classes, counts, n_classes) + _PRIOR_PSEUDO_COUNT
    for _ in range(steps):
        expected_positives = counts * model.posterior(votes, classes)
        n_correct = expected_positives @ (votes > 0) + (counts - expected_positives) @ (
            votes < 0
        )
        n_positive = np.bincount(classes, expected_positives, n_classes)
        model = LabelModel(
            np.clip(
                (n_correct + _PRIOR_PSEUDO_COUNT * _PRIOR_RELIABILITY) / n_votes,
                *_RELIABILITY_RANGE
            ),
            np.clip(
                (n_positive + _PRIOR_PSEUDO_COUNT / 2) / n_examples, *_CLASS_PRIOR_RANGE
            ),
        )
    return model


def fit_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.1,
    steps: int = 200,
) -> np.ndarray:
    """Fit logistic regression on soft labels with AdaGrad. Rows hold active feature indices."""
    feature_ids, indices = np.unique(features, return_inverse=True)
    indices = indices.reshape(features.shape)
    weights = np.zeros(len(feature_ids))
    grad_sq_sum = np.ones(len(feature_ids))
    for _ in range(steps):
        errors = sigmoid(weights[indices].sum(axis=1)) - targets
        gradient = np.bincount(
            indices.ravel(), np.repeat(errors, indices.shape[1]), len(feature_ids)
        )
        gradient = gradient + l2_penalty * weights
        grad_sq_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return np.bincount(feature_ids, weights, n_features).astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
