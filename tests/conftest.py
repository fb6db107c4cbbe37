import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from parkwatch.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_root():
    return data_root()


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, app="parkwatch-tests",
                            checkpoint_dir=ckpt)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
