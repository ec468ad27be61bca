"""Shared fixtures: a local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from encore.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1")
    return root


@pytest.fixture(scope="session")
def data_dirs() -> dict[str, str]:
    root = data_root()
    return {sf: os.path.join(root, sf) for sf in ("sf0.001", "sf0.01", "sf0.1")}


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="encore-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[8]", "encore-tests",
        {"spark.sql.shuffle.partitions": "8",
         "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
         "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
         "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
