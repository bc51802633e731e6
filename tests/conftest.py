"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from aislekit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="aislekit-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
