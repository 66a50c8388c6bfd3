import os
import tempfile

import pytest

from quarry.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    chk = tempfile.mkdtemp(prefix="run-chk-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    session = build_session("local[4]", "quarry-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": chk, "quarry.output.dir": out})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
