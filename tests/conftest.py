import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from catchment.session import session_builder
from tests.awkward_tables import write_tables
from tests.support import LARGE_DATA_CONF, DataFolder, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_data_spark(spark) -> SparkSession:
    """Return a session configured to use large-data query plans on small inputs."""
    return create_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["spark", "large_data_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["ordinary", "hostile"])
def tables(request, spark, large_data_spark, data_dir, tmp_path_factory) -> DataFolder:
    if request.param == "ordinary":
        return DataFolder(spark, data_dir / "sf0.01", cloud_count=100)
    return DataFolder(
        large_data_spark, write_tables(tmp_path_factory.mktemp("tables")), cloud_count=5
    )
