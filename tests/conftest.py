import os
import tempfile

import pytest
from courtside.session import build_session, work_dir

FOLDERS = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tables-")}


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="courtside-tests", master="local[4]", shuffle_partitions=4, conf=FOLDERS)
    session.sparkContext.setLogLevel("ERROR")
    work_dir(session)  # keeps the configured checkpoint folder; a private one only when none is set
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"
