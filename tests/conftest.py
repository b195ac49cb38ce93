import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.join(ROOT, "tests"))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from chargeflow.session import CHECKPOINT_DIR_KEY, build_session

    session = build_session("local[4]", app_name="chargeflow-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None) and session.sparkContext.getCheckpointDir() is None:
        folder = tempfile.mkdtemp(prefix="chargeflow-tests-")
        session.conf.set(CHECKPOINT_DIR_KEY, folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="chargeflow-test-")
