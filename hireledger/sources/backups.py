"""Date-stamped, lossless backups. A backup is valid only after all its tables are written and it is committed."""

import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.errors import TableNotFoundError
from hireledger.session import observe, run_concurrently
from hireledger.sources.commits import CommitLog
from hireledger.sources.tables import Table


def backup_tables(
    spark: SparkSession, tables: Mapping[str, Table], root: str, backup_date: date
) -> None:
    """Copy tables exactly as stored to ``<root>/<backup_date>``. Backups for other dates are left untouched."""
    commit_log = CommitLog(spark, f"{root}/{backup_date}")

    def copy_table(name: str, table: Table) -> dict[str, Any]:
        relative_path = f"{name}/{uuid.uuid4().hex}"
        df, observation = observe(table.read(), rows=F.expr("count(*)"))
        df.write.parquet(f"{root}/{backup_date}/{relative_path}")
        return {
            "files": relative_path,
            "schema": df.schema.jsonValue(),
            "notes": table.notes,
            **observation.get,
        }

    manifests = run_concurrently(
        spark, *(partial(copy_table, name, table) for name, table in tables.items())
    )
    commit_log.publish(dict(zip(tables, manifests)))


def _open(
    spark: SparkSession, root: str, backup_date: date, name: str
) -> tuple[DataFrame, dict[str, Any]]:
    manifest = (CommitLog(spark, f"{root}/{backup_date}").latest or {}).get(name)
    if manifest is None:
        raise TableNotFoundError(
            f"{root} has no finished backup of {name} stamped {backup_date}"
        )
    schema = StructType.fromJson(manifest["schema"])
    return (
        spark.read.schema(schema).parquet(f"{root}/{backup_date}/{manifest['files']}"),
        manifest,
    )


def read_backup(
    spark: SparkSession, root: str, backup_date: date, name: str
) -> DataFrame:
    """Read a table's backup with its recorded schema. Raises ``TableNotFoundError`` if none was committed."""
    return _open(spark, root, backup_date, name)[0]


def restore_table(root: str, backup_date: date, name: str, target: Table) -> int:
    """Replace a table with its backup, rejecting a backup that is uncommitted or fails the row count check.

    The table's load watermark is restored too, so that later days can be reloaded.
    """
    df, manifest = _open(target.spark, root, backup_date, name)
    if (row_count := df.count()) != manifest["rows"]:
        raise TableNotFoundError(
            f"the {backup_date} backup of {name} has {row_count} of its {manifest['rows']} rows"
        )
    return target.replace(df, notes=dict.fromkeys(target.notes) | manifest["notes"])
