"""Shared fixtures: Spark sessions and temporary landing and warehouse directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hireledger.session import GROUP_ROWS_CONF, SHARED_FOLDER_CONF, build_session
from hireledger.sources.warehouse import Warehouse
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        SHARED_FOLDER_CONF: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces large-data code paths on tiny inputs and uses a time zone far from the data's."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_CONF, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
