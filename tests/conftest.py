"""Shared Spark session and dataset directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.support.made_up_market import write_market_tables
from tests.support.session import local_session

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("repeatable")


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = local_session(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory) -> str:
    """Return the path to the ``TEST_MARKET`` dataset, or a small synthetic one with edge cases."""
    if name := os.environ.get("TEST_MARKET"):
        return get_dataset_path(name)
    return write_market_tables(tmp_path_factory.mktemp("market"))
