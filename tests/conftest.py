import os

import pytest

from corate.session import start_session
from corate.sources.storage import Storage
from corate.sources.tables import read_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Fail on implicit cross joins, including in intermediate tables.
        "spark.sql.crossJoin.enabled": "false",
        # Use a non-UTC zone so that tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Reduce startup overhead, which dominates the suite's thousands of tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return start_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def samples_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_all(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def odd_ratings(spark, odd_dir):
    return read_table(spark, odd_dir, "ratings")


@pytest.fixture
def storage(spark, tmp_path):
    # The directory name includes URI and glob special characters to exercise escaping.
    return Storage(spark, str(tmp_path / "store [a] {b}"))
