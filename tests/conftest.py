import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from basketflow.session import checkpoint_dir, local_session

    s = local_session(cores=4, shuffle_partitions=4, app="basketflow-tests")
    s.sparkContext.setLogLevel("OFF")
    checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_folder(data_root):
    return os.path.join(data_root, "sf0.001")
