import os
import tempfile

import pytest

from lotwise.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="lotwise-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lotwise-test-")
