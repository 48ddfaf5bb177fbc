import os
import tempfile

import pytest

from runnel.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="runnel-tests-")
    session = build_session("local[4]", "runnel-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": folder, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(TEST_DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(TEST_DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(TEST_DATA_DIR, "odd")
