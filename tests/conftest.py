"""Shared Spark session for the test suite.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.  The checkpoint folder is a fresh
temporary folder because a test session has no shared storage configured.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shopfloor.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=work)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_root("sf0.001")
