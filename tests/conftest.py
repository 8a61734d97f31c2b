"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests import shops
from tillwise.session import build_session

settings.register_profile(
    "spark", max_examples=4, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # On small test data, plan formatting and code generation dominate the runtime.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.wholeStage": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    yield session
    session.stop()


def _test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_shop() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_source_tables(
        tmp_path_factory.mktemp("corner"), shops.small_shop_tables()
    )


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_source_tables(
        tmp_path_factory.mktemp("awkward"), shops.awkward_shop()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_source_tables(tmp_path_factory.mktemp("empty"), {})
