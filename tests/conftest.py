"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import pytest

from support import data_dir, local_spark


@pytest.fixture(scope="session")
def spark():
    yield local_spark()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
