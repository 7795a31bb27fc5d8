"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pagetide.operators.joins import BROADCAST_SETTING
from pagetide.operators.skew import TASK_ROWS_SETTING
from pagetide.reports.report_store import ReportStore
from pagetide.session import SHARED_FOLDER_SETTING, build_session, with_settings
from pagetide.store.page_store import PageStore
from tests import odd_tables
from tests.builders import save_tables

# Exercise large-scale code paths on small inputs: disable broadcasts and split groups across tasks.
LARGE_CLUSTER_CONF = {
    BROADCAST_SETTING: "0",
    TASK_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Share the codegen cache across tests and streams so generated code is compiled once.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Results must not depend on the time zone. This one has a DST gap within the test data.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def large_cluster(spark: SparkSession) -> Iterator[None]:
    with with_settings(spark, LARGE_CLUSTER_CONF):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> PageStore:
    return PageStore(spark, str(tmp_path / "store"))


@pytest.fixture
def reports(spark: SparkSession, tmp_path: Path) -> ReportStore:
    return ReportStore(spark, str(tmp_path / "reports"))


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    return odd_tables.generate_tables()


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, odd: dict
) -> str:
    return save_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return save_tables(tmp_path_factory.mktemp("empty"))
