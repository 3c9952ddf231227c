"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest
from table_checks import scale_dir

from firmlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("firmlake-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest scale."""
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Folder of the scale the oracles are checked at."""
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return scale_dir("odd")
