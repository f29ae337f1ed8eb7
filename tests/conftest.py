"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest

from clicksift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="clicksift-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
