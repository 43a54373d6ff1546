"""Shared fixtures: one local session for the suite and the test-data folder.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` tables
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sluice.operators.scan import ROWS_PER_BUCKET_CONF
from sluice.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sluice-tests-")
    session = build_session("sluice-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    # Small scan buckets, so every carry-in path runs on small inputs.
    session.conf.set(ROWS_PER_BUCKET_CONF, "64")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="sluice-case-")
