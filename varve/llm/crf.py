"""A linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1).

Arrays hold the concatenated lines of many sequences; sequence ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from varve.llm.descent import minimize
from varve.llm.line_features import N_FEATURES, N_LEVELS

# A line's label depends on the features of the previous, current and next lines.
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
# Level 0 is reserved for a missing neighbour.
_WEIGHTS_SHAPE = (len(_NEIGHBOUR_OFFSETS) * N_FEATURES, N_LEVELS + 1)
_MAX_EMISSION_SCORE = 200.0


class Posterior(NamedTuple):
    """Per-line marginal probabilities of the good label, expected transition counts, and log Z."""

    good: np.ndarray
    transitions: np.ndarray
    log_partition: float


class LineCrf(NamedTuple):
    """CRF parameters: emission weights (log-odds of a good line) by feature and level, and transition scores."""

    table: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good, given its full sequence."""
        emissions = self.table.take(_compute_weight_indices(features, offsets)).sum(
            axis=0
        )
        return forward_backward(emissions, self.transitions, offsets).good


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float = 3.0,
    max_steps: int = 80,
) -> LineCrf:
    """Fit a CRF by maximising the penalised conditional likelihood. Empty input yields all-zero weights.

    The fitted and penalised parameters are the deltas between consecutive levels of a feature, so a level
    missing from the training data is treated like its neighbours.
    """
    indices = _compute_weight_indices(features, offsets)
    transition_ids = np.delete(2 * np.roll(labels, 1) + labels, offsets[:-1])
    observed_counts = np.bincount(transition_ids, minlength=4).reshape(2, 2)

    def build_model(weights: np.ndarray) -> LineCrf:
        return LineCrf(
            weights[4:].reshape(_WEIGHTS_SHAPE).cumsum(axis=1),
            weights[:4].reshape(2, 2),
        )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        table, transitions = build_model(weights)
        emissions = table.take(indices).sum(axis=0)
        posterior = forward_backward(emissions, transitions, offsets)
        loss = (
            posterior.log_partition
            - (emissions * labels).sum()
            - (transitions * observed_counts).sum()
        )
        table_grad = np.bincount(
            indices.ravel(), np.tile(posterior.good - labels, len(indices)), table.size
        )
        delta_grad = table_grad.reshape(_WEIGHTS_SHAPE)[:, ::-1].cumsum(axis=1)[:, ::-1]
        return loss, np.append(posterior.transitions - observed_counts, delta_grad)

    return build_model(
        minimize(loss_and_gradient, 4 + np.prod(_WEIGHTS_SHAPE), penalty, max_steps)
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference. ``emissions`` holds the scores for the good label; the bad label scores 0.

    Both passes are prefix products of 2 x 2 matrices computed by recursive doubling, so the number of array
    operations is logarithmic in the maximum sequence length. The first matrix of a sequence has identical
    rows, which makes the products independent of earlier sequences.
    """
    clipped = np.clip(emissions, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
    has_previous = np.ones(len(emissions), bool)
    has_previous[offsets[:-1]] = False
    factors = np.exp(transitions[:, :, None] * has_previous + np.outer([0, 1], clipped))
    max_length = np.diff(offsets).max(initial=0)

    forward = np.roll(_prefix_products(factors, max_length).sum(axis=0), 1, axis=1)
    reverse_products = _prefix_products(
        factors.transpose(1, 0, 2)[:, :, ::-1], max_length
    )
    backward = np.roll(reverse_products.sum(axis=0)[:, ::-1], -1, axis=1)
    forward_scores = forward[:, None] * factors
    pair_probs = forward_scores * backward
    pair_probs /= pair_probs.sum(axis=(0, 1))
    log_partition = (
        np.log(forward_scores.sum(axis=(0, 1))).sum()
        + np.maximum(emissions - clipped, 0).sum()
    )
    return Posterior(
        pair_probs[:, 1].sum(axis=0),
        (pair_probs * has_previous).sum(axis=2),
        log_partition,
    )


def _prefix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Multiply each matrix by at least its ``min_window - 1`` predecessors, normalising to sum to 1."""
    products = np.ascontiguousarray(matrices / matrices.sum(axis=(0, 1)))
    stride = 1
    while stride < min_window:
        combined = np.einsum(
            "ijn,jkn->ikn", products[:, :, :-stride], products[:, :, stride:]
        )
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _compute_weight_indices(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the flat index of the active weight for each weight table row and each line."""
    lines = np.arange(len(features))
    lengths = np.diff(offsets)
    start = np.repeat(offsets[:-1], lengths)
    end = np.repeat(offsets[1:], lengths)
    levels = [
        (np.roll(features, -shift, axis=0).T + 1)
        * ((start <= lines + shift) & (lines + shift < end))
        for shift in _NEIGHBOUR_OFFSETS
    ]
    return np.ascontiguousarray(
        np.vstack(levels) + np.arange(_WEIGHTS_SHAPE[0])[:, None] * _WEIGHTS_SHAPE[1]
    )
