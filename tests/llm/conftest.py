"""A local session for the text operators' tests."""

import tempfile

import pytest

from firmlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("firmlake-text-tests", master="local[8]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp"))
    yield session
