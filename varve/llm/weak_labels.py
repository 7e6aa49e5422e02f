"""Weak supervision: learning from labeler votes without ground-truth labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from varve.llm.descent import minimize

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Pseudo-counts of each vote for the negative and positive class. The prior assumes that a labeler
# mostly abstains and is correct more often than not.
_PRIOR_VOTES = np.array([[1.0, 2.0, 0.1], [0.1, 2.0, 1.0]])
_MAX_ITERATIONS = 200


class LabelModel(NamedTuple):
    """The positive-class probability of each vote pattern and the estimated accuracy of each labeler."""

    positive: np.ndarray
    reliability: np.ndarray


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a Dawid-Skene (1979) model to distinct vote patterns and their counts by expectation-maximization.

    Labelers are assumed to be conditionally independent given the true class, so one that agrees with the
    others is estimated as reliable. Examples with no ``FOR`` vote are treated as negative, which makes the
    two classes identifiable. A labeler that always abstains has a reliability of NaN.
    """
    one_hot_votes = (votes[:, :, None] == [AGAINST, ABSTAIN, FOR]).astype(float)
    has_positive_vote = (votes == FOR).any(axis=1)
    positive_probs = has_positive_vote * sigmoid(2.0 * votes.sum(axis=1))
    for _ in range(_MAX_ITERATIONS):
        expected_counts = counts * np.stack([1 - positive_probs, positive_probs])
        confusion = (
            np.einsum("cp,plv->clv", expected_counts, one_hot_votes)
            + _PRIOR_VOTES[:, None]
        )
        confusion /= confusion.sum(axis=2, keepdims=True)
        class_sizes = expected_counts.sum(axis=1, keepdims=True) + 1
        log_joint = np.log(class_sizes) + np.einsum(
            "plv,clv->cp", one_hot_votes, np.log(confusion)
        )
        positive_probs, previous_probs = (
            has_positive_vote * sigmoid(log_joint[1] - log_joint[0]),
            positive_probs,
        )
        if np.allclose(positive_probs, previous_probs, rtol=0, atol=1e-7):
            break
    n_correct = (counts * positive_probs) @ (votes == FOR) + (
        counts * (1 - positive_probs)
    ) @ (votes == AGAINST)
    n_votes = counts @ (votes != ABSTAIN)
    return LabelModel(
        positive_probs, n_correct / np.where(n_votes > 0, n_votes, np.nan)
    )


def fit_classifier(
    features: Sequence[Sequence[int]],
    soft_labels: np.ndarray,
    n_weights: int,
    penalty: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression on hashed features with probabilistic labels and return its weights."""
    row_indices = np.repeat(
        np.arange(len(features)), np.array([len(row) for row in features], int)
    )
    feature_indices = np.array([feature for row in features for feature in row], int)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(row_indices, weights[feature_indices], len(features))
        loss = (np.logaddexp(0, logits) - soft_labels * logits).sum()
        return loss, np.bincount(
            feature_indices, (sigmoid(logits) - soft_labels)[row_indices], n_weights
        )

    return minimize(loss_and_gradient, n_weights, penalty, max_steps=100)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2
