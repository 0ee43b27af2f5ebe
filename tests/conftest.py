import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from salarium.session import CHECKPOINT_DIR_KEY, build_session, configured_checkpoint_dir


SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="salarium-warehouse-"),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("salarium-tests", master="local[*]", **SETTINGS)
    if not configured_checkpoint_dir(session):
        # No shared checkpoint folder configured: give the tests their own.
        session.stop()
        own = {CHECKPOINT_DIR_KEY: tempfile.mkdtemp(prefix="salarium-tests-")}
        session = build_session("salarium-tests", master="local[*]", **SETTINGS, **own)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="salarium-test-")
