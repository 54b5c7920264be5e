import os
import tempfile

import pytest

from tapwatch.session import build_session


def tables_dir(sf: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR`` holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf["spark.checkpoint.dir"] = scratch + "/checkpoints"
    conf["spark.sql.warehouse.dir"] = scratch + "/warehouse"
    session = build_session("tapwatch-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables_dir("sf0.01")
