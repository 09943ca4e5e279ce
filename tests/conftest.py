"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marquee.session import ROWS_PER_TASK_SETTING, build_session
from tests import odd_tables
from tests.support import settings, write_parquet


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small data by lowering the hot-key threshold and disabling auto-broadcast."""
    with settings(
        spark, {ROWS_PER_TASK_SETTING: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def _sample_data_path(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each synthetic edge-case table from `odd_tables` as three Parquet files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, table in odd_tables.build_tables().items():
        for part in range(3):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                table.take(list(range(part, len(table), 3))),
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in odd_tables.build_tables().items():
        write_parquet(data_dir / f"{name}.parquet", table.slice(0, 0))
    return str(data_dir)
