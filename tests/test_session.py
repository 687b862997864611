"""Tests for the shared scratch directory and concurrent Spark actions."""

import time
from types import SimpleNamespace

import pytest

from hireledger.plans.loads.sql_warehouse import JDBC_URL, open_sql_warehouse
from hireledger.session import (
    SHARED_FOLDER_CONF,
    materialize,
    run_concurrently,
    make_scratch_path,
)


def make_cluster_session_stub(conf):
    """Return a minimal stub of a cluster SparkSession with the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(SHARED_FOLDER_CONF) in path for path in files)


def test_cluster_session_requires_shared_folder_and_jdbc_url():
    assert make_scratch_path(
        make_cluster_session_stub({SHARED_FOLDER_CONF: "hdfs:///shared/"}), "step"
    ).startswith("hdfs:///shared/h")
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONF):
        make_scratch_path(make_cluster_session_stub({}), "step")
    with pytest.raises(ValueError, match=JDBC_URL), open_sql_warehouse(
        make_cluster_session_stub({})
    ):
        pass


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
    assert run_concurrently(spark, lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]
