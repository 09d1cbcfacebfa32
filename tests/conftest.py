import os
import tempfile

import pytest

from lockpulse.session import build_session

# When the jobs under test take place; the test tables were made for this time.
os.environ["LOCKPULSE_AS_OF"] = "2026-03-02T12:00:00Z"


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, driver_memory="4g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lockpulse-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lockpulse-test-")
