"""Dated CSV exports of daily changes that round-trip losslessly.

Null is written as an empty field and the empty string as ``""``, so no value can be mistaken for either. Each
export is stored in ``<root>/<entity>/<run date>/``, which contains only its current files, so any CSV reader can
load the folder directly. Exports are staged under ``<root>.aside`` and then moved into place. An export replaced
by a rerun is archived under the same staging root.
"""

import json
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.errors import TableNotFoundError
from hireledger.folders import Folder

_SCHEMA_FILE = "_schema.json"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _staging_root(root: str) -> str:
    return f"{root.rstrip('/')}.aside"


def _find_replaced_exports(
    spark: SparkSession, root: str, entity: str, run_date: date
) -> tuple[str, int]:
    """Return the archive path for a date's replaced exports and the latest archived version (0 if none)."""
    archive_path = f"{_staging_root(root)}/{entity}-{run_date}"
    return archive_path, max(map(int, Folder(spark, archive_path).names()), default=0)


def _find_latest_export(
    spark: SparkSession, root: str, entity: str, run_date: date
) -> str | None:
    """Return the export's path, falling back to the latest archived version if a rerun was interrupted mid-swap."""
    if Folder(spark, export_path := f"{root}/{entity}/{run_date}").exists():
        return export_path
    archive_path, latest_version = _find_replaced_exports(spark, root, entity, run_date)
    return f"{archive_path}/{latest_version}" if latest_version else None


def export_days(
    df: DataFrame, day_expr: Column, days: Iterable[date], root: str, entity: str
) -> None:
    """Export ``df`` partitioned by ``day_expr`` in one job. Each of ``days`` gets an export, header-only if empty."""
    spark = df.sparkSession
    staging_path = f"{_staging_root(root)}/draft-{uuid.uuid4().hex}"
    df.withColumn("export_day", day_expr).write.partitionBy("export_day").options(
        **_CSV_OPTIONS
    ).csv(staging_path)
    for run_date in days:
        staged_export = Folder(spark, f"{staging_path}/export_day={run_date}")
        export_path = f"{root}/{entity}/{run_date}"
        if not staged_export.exists():
            staged_export.add("header.csv", ",".join(df.columns) + "\n")
        staged_export.add(_SCHEMA_FILE, df.schema.json())
        if (current_export := Folder(spark, export_path)).exists():
            archive_path, latest_version = _find_replaced_exports(
                spark, root, entity, run_date
            )
            current_export.move_to(f"{archive_path}/{latest_version + 1}")
        staged_export.move_to(export_path)
    Folder(spark, staging_path).remove()


def export_changes(df: DataFrame, root: str, entity: str, run_date: date) -> str:
    """Write ``df`` as the export for one entity and date, and return the folder containing the CSV files."""
    export_days(df, F.lit(run_date), [run_date], root, entity)
    return f"{root}/{entity}/{run_date}"


def has_export(spark: SparkSession, root: str, entity: str, run_date: date) -> bool:
    return _find_latest_export(spark, root, entity, run_date) is not None


def read_export(
    spark: SparkSession, root: str, entity: str, run_date: date
) -> DataFrame:
    """Read an export using the schema recorded when it was written."""
    export_path = _find_latest_export(spark, root, entity, run_date)
    if export_path is None:
        raise TableNotFoundError(
            f"{root} has no finished export of {entity} for {run_date}"
        )
    # By default the reader also parses "" as null. A nullValue that never occurs in the data keeps them distinct.
    return (
        spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
        )
        .schema(
            StructType.fromJson(
                json.loads(Folder(spark, export_path).read(_SCHEMA_FILE))
            )
        )
        .csv(export_path)
    )


def list_unused_exports(spark: SparkSession, root: str) -> list[str]:
    """List the archive folders of replaced exports and the staging folders of interrupted or in-progress writes."""
    return sorted(
        f"{_staging_root(root)}/{name}"
        for name in Folder(spark, _staging_root(root)).names()
    )
