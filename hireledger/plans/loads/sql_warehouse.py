"""Loads that target a SQL warehouse over JDBC. History loads write only changed rows to the database."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.entities import Entity
from hireledger.operators import merge
from hireledger.operators.conform import REJECT_REASON
from hireledger.operators.extracts import build_daily_batch
from hireledger.operators.relational import semi_join_keys
from hireledger.operators.versions import OPEN_END
from hireledger.plans.loads.merging import classify
from hireledger.session import materialize, is_local_mode
from hireledger.sources.jdbc import SqlWarehouse
from hireledger.sources.landing import Landing

JDBC_URL = "spark.hireledger.jdbc.url"


@contextmanager
def open_sql_warehouse(spark: SparkSession) -> Iterator[SqlWarehouse]:
    """Yield the database configured by ``spark.hireledger.jdbc.url``.

    If the URL is unset, local mode falls back to a temporary in-memory Derby database. Other processes
    cannot access it, so the URL is required on a cluster.
    """
    if url := spark.conf.get(JDBC_URL, None):
        yield SqlWarehouse(spark, url)
        return
    if not is_local_mode(spark):
        raise ValueError(f"set {JDBC_URL} to a database that all executors can reach")
    java = spark._jvm.java
    url = f"jdbc:derby:memory:trial{uuid.uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield SqlWarehouse(spark, url)
    finally:
        # Derby raises an exception to signal a successful drop.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def publish_snapshot(df: DataFrame, entity: Entity, database: SqlWarehouse) -> int:
    """Reload an entity's table and return the row count. The table definition is kept unless the columns changed."""
    columns_match = database.exists(entity.name) and set(
        database.read(entity.name).columns
    ) == set(df.columns)
    return (database.truncate_and_load if columns_match else database.replace)(
        df, entity.name, entity.key
    )


def _add_rejects(rejects: DataFrame, entity: Entity, database: SqlWarehouse) -> None:
    table = f"{entity.name}_rejects"
    database.append(
        rejects.subtract(database.read(table)) if database.exists(table) else rejects,
        table,
        entity.key,
    )


def publish_daily(
    entity: Entity, source: Landing, database: SqlWarehouse, run_date: date
) -> None:
    """Merge a daily batch into the database's history table, reading only its open versions.

    The keys of rejected rows are appended to ``<entity>_rejects`` with their reasons, deduplicated per day.
    """
    table, key = entity.name, entity.key
    batch = build_daily_batch(source.extract(entity), entity, run_date)
    stored_versions = database.read(table, split_by="row_no").filter(
        F.col("end_date") == OPEN_END
    )
    matched_versions = materialize(
        semi_join_keys(stored_versions, batch, key, spread_by="row_no")
    )
    classified = materialize(classify(batch, matched_versions, entity, run_date))
    versions_to_close = semi_join_keys(
        matched_versions, merge.get_new_versions(classified), key, spread_by="row_no"
    )
    merged = merge.apply_changes(
        versions_to_close,
        classified,
        key,
        number_after=database.read_greatest(table, "row_no"),
    )
    _add_rejects(
        merge.get_rejected_rows(classified).select(
            key, "effective_date", REJECT_REASON
        ),
        entity,
        database,
    )
    database.swap_versions(versions_to_close, merged, table, key)
