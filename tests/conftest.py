import os
import tempfile

import pytest

from lakefold.session import build_session


def data_dir(name: str) -> str:
    """A lake folder under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "lakefold-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakefold-test-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lakefold-test-", dir="/tmp")
