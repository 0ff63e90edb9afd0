"""Shared fixtures: one local session per test run and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint_root = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session(
        master="local[4]", app_name="quarry-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoint_root, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    assert session.conf.get("spark.checkpoint.dir") == checkpoint_root
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
