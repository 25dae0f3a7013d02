import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from feedlake.session import prepare_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """Folder of one table set: sf0.001, sf0.01, sf0.1 or odd (small, with nulls and repeats)."""
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("feedlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-test-"))
    prepare_session(session)
    yield session


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)
