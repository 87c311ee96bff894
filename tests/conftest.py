"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from liftframe import create_session
from liftframe.operators.skew import HOT_KEY_ROWS_CONFIG_KEY
from tests.building import write_shop_tables
from tests.odd_shop import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # This zone switches to DST within the test data; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        # The tables are small, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with about 10,000 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with many nulls, duplicates, ties and boundary times."""
    return write_shop_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every table exists but is empty."""
    return write_shop_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in odd_tables()}
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_keys_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold to 12 rows so that small tables exercise skew handling."""
    spark.conf.set(HOT_KEY_ROWS_CONFIG_KEY, "12")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONFIG_KEY)
