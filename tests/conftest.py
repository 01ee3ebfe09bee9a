import os

import pytest

from loadlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app="loadlens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
