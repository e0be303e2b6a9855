import os
import time

import pytest
from hypothesis import HealthCheck, Phase, settings

from shoptrail.plans.warehouse import Warehouse
from shoptrail.session import start_session

# Each example runs a Spark job, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts between datetimes and timestamps using the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler. Hadoop spawns a process for each
            # local file it writes, so use vfork to make that cheap and skip writing checksum files.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn600m"
            " -XX:+UseParallelGC -XX:MetaspaceSize=512m -Djdk.lang.Process.launchMechanism=VFORK",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tables(spark):
    """Return a new, empty warehouse."""
    return Warehouse(spark)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_data(data_root):
    return f"{data_root}/sf0.1"
