"""Shared fixtures: one local session per test run and the lake test folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from placelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="placelake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placelake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="placelake-test-")
