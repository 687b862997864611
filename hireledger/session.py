"""Spark session settings, the cluster's shared folder, and durable materialization to truncate lineage."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hireledger.folders import Folder

Action = Callable[[], Any]

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
GROUP_ROWS_CONF = "spark.hireledger.groupRows"
DEFAULT_GROUP_ROWS = 65_536

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Whole-stage codegen output for 70 typed columns is too large to JIT-compile; split code runs a third faster.
    "spark.sql.codegen.maxFields": "30",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task write its open and closed versions concurrently, without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # No job adds session artifacts, so all can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Paths of the intermediate tables written by this run. Cleanup only ever deletes these paths.
_MATERIALIZED_PATH_BY_TABLE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_MATERIALIZED_PATHS_BY_SESSION: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("hireledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def group_rows(spark: SparkSession) -> int:
    """Return the skew threshold: the maximum rows per key in one task before the key is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_CONF, str(DEFAULT_GROUP_ROWS)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireledger-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/hireledger/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics. The
    table persists until it is dropped or the application exits.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "step")
    # Dictionary encoding takes a third of the write time and would make the file size understate the in-memory size.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    Folder(spark, path).remove_on_exit()
    table = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATH_BY_TABLE[table] = path
    _MATERIALIZED_PATHS_BY_SESSION.setdefault(spark, []).append(path)
    return table


def materialize_with_days(df: DataFrame, day_expr: str) -> tuple[DataFrame, list[date]]:
    """Materialize ``df`` and return it with the sorted distinct dates of the SQL expression ``day_expr``."""
    observed_df, observation = observe(
        df, days=F.expr(f"concat_ws(' ', collect_set(string({day_expr})))")
    )
    return materialize(observed_df), sorted(
        map(date.fromisoformat, observation.get["days"].split())
    )


def get_materialized_bytes(table: DataFrame) -> int:
    """Return the on-disk size in bytes of a table returned by ``materialize``."""
    return Folder(table.sparkSession, _MATERIALIZED_PATH_BY_TABLE[table]).size()


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call this only once nothing will read them again."""
    for table in tables:
        Folder(table.sparkSession, _MATERIALIZED_PATH_BY_TABLE.pop(table)).remove()


def drop_all_materialized(spark: SparkSession) -> None:
    """Delete every table that was materialized through this session object."""
    for path in _MATERIALIZED_PATHS_BY_SESSION.pop(spark, []):
        Folder(spark, path).remove()


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def run_concurrently(
    spark: SparkSession, first_action: Action, *other_actions: Action
) -> list[Any]:
    """Run independent actions concurrently, so that small ones use the cores a large one leaves idle.

    Results are returned in argument order. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(other_actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        first_result = first_action()
    return [first_result, *(future.result() for future in futures)]
