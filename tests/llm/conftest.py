"""Shared fixtures and helpers for the corpus tests."""

from __future__ import annotations

import os

import pytest

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key _key _KEY_ _salt words position shingle count digest fingerprint group score n_tokens host path rule "
    "template slots payload head part chosen token_ids label a.b"
).split()


def _add_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"1 AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


@pytest.fixture(scope="session")
def tokenizer_file():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
