"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetpay.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """Folder of tables at a given scale: sf('0.01')."""
    return lambda scale: os.path.join(data_dir, f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app="fleetpay-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="fleetpay-tests-")
        session.sparkContext.setCheckpointDir(root)
        session.conf.set("spark.checkpoint.dir", root)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for one test's output tables."""
    return str(tmp_path)
