"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from wardhouse.session import build_session
from wardhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "wardhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On tiny tables, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The root directory of the test snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
