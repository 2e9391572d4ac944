"""Tests for the factorisation machine and the quality classifier built on it."""

import itertools
import zlib

import numpy as np
import pytest
from tillmart.llm import queries
from tillmart.llm.factorisation import FactorisationMachine, fit_factorisation_machine

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_score_matches_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, (30, 5))
    rows = [
        (rng.choice(30, size, replace=False), rng.normal(size=size))
        for size in (1, 2, 7, 20)
    ]
    for (indices, values), probability in zip(
        rows, FactorisationMachine(weights).probabilities(rows), strict=True
    ):
        pairs = itertools.combinations(zip(indices, values, strict=True), 2)
        log_odds = weights[indices, 0] @ values + sum(
            weights[i, 1:] @ weights[j, 1:] * x * y for (i, x), (j, y) in pairs
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_factorisation_machine_learns_xor():
    rows = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    xor_labels = np.array([0, 1, 1, 0])
    assert fit_factorisation_machine(rows, xor_labels, 4).probabilities(
        rows
    ) == pytest.approx(xor_labels, abs=0.1)


@pytest.mark.parametrize("count", [10_000, 25_001])
def test_fits_every_training_row(count):
    rows = [(np.array([index]), np.ones(1)) for index in range(count)]
    labels = np.arange(count) % 2
    probabilities = fit_factorisation_machine(rows, labels, count).probabilities(rows)
    assert np.count_nonzero(np.sign(probabilities - 0.5) == 2 * labels - 1) == count
