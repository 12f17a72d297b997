import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from creditlake.session import DEFAULT_CONF


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("creditlake-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    # Tests name their own fresh shared folder rather than the machine default.
    folder = tempfile.mkdtemp(prefix="creditlake-test-")
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", folder)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")
