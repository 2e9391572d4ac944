"""A second-order factorisation machine for sparse rows, with a logistic output.

Each pairwise feature interaction is weighted by the dot product of two latent vectors. The identity
``sum(i < j) <vi, vj> xi xj = (|sum vi xi|^2 - sum |vi xi|^2) / 2`` makes scoring a row linear in its feature count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillmart.llm.batches import sizes_to_offsets

SparseRow = tuple[np.ndarray, np.ndarray]


class FactorisationMachine(NamedTuple):
    """Each row of ``weights`` holds a feature's linear weight, then its latent vector. A constant feature is the bias."""

    weights: np.ndarray

    def probabilities(self, rows: Sequence[SparseRow]) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature indices and values. Rows must be non-empty."""
        return _forward(self.weights, *_flatten_sparse_rows(rows))[0]


def fit_factorisation_machine(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    rank: int = 4,
    min_steps: int = 600,
    batch_size: int = 32,
    learning_rate: float = 0.1,
    weight_decay: float = 1e-3,
) -> FactorisationMachine:
    """Minimise log loss with AdaGrad over seeded, shuffled epochs, so that every row is used equally often.

    Runs as many full epochs as needed to reach ``min_steps``. With no training rows, the model always predicts 0.5.
    """
    weights = np.zeros((num_features, 1 + rank))
    if not rows:
        return FactorisationMachine(weights)
    rng = np.random.default_rng(0)
    # Initialise the accumulator above zero so that a word seen only once doesn't get a full-size update.
    squared_grad_sums = np.full_like(weights, 1e-2)
    seen = np.zeros(num_features, bool)
    for batch in _shuffled_batches(len(rows), batch_size, min_steps, rng):
        indices, values, offsets = _flatten_sparse_rows(
            [rows[row_idx] for row_idx in batch]
        )
        active, inverse = np.unique(indices, return_inverse=True)
        unseen = active[~seen[active]]
        weights[unseen, 1:], seen[unseen] = (
            rng.normal(0, 0.01, (len(unseen), rank)),
            True,
        )

        predictions, terms, sums = _forward(weights, indices, values, offsets)
        sizes = np.diff(offsets)
        partials = np.repeat(sums, sizes, axis=0) - terms
        partials[:, 0] = 1
        partials *= (
            np.repeat(predictions - labels[batch], sizes) * values / len(batch)
        )[:, None]
        gradient = (
            np.stack([np.bincount(inverse, col) for col in partials.T], axis=1)
            + weight_decay * weights[active]
        )
        squared_grad_sums[active] += gradient**2
        weights[active] -= learning_rate * gradient / np.sqrt(squared_grad_sums[active])
    return FactorisationMachine(weights)


def _shuffled_batches(
    num_rows: int, batch_size: int, min_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of row indices for full epochs, split evenly so a short last batch doesn't overweight its rows."""
    steps_per_epoch = math.ceil(num_rows / batch_size)
    for _ in range(math.ceil(min_steps / steps_per_epoch)):
        yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)


def _flatten_sparse_rows(
    rows: Sequence[SparseRow],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = zip(*rows, strict=True)
    return (
        np.concatenate(indices),
        np.concatenate(values),
        sizes_to_offsets([len(row) for row in indices]),
    )


def _forward(
    weights: np.ndarray, indices: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's probability, each feature's weights scaled by its value, and per-row sums of those terms."""
    terms = weights[indices] * values[:, None]
    sums = np.add.reduceat(terms, offsets[:-1])
    sums_of_squares = np.add.reduceat(terms**2, offsets[:-1])
    log_odds = sums[:, 0] + (sums**2 - sums_of_squares)[:, 1:].sum(axis=1) / 2
    return (1 + np.tanh(log_odds / 2)) / 2, terms, sums
