"""Shared fixtures for test datasets and table factories."""

from __future__ import annotations

import os

import pytest

from tests import building


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return building.write_tables(
        tmp_path_factory.mktemp("awkward"), **building.make_edge_case_tables(seed=7)
    )


@pytest.fixture
def folder_of(tmp_path_factory):
    """Provide a factory that writes rows as raw tables and returns their directory. Omitted tables are empty."""
    return lambda **tables: building.write_tables(
        tmp_path_factory.mktemp("tables"), **tables
    )
