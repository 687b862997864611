"""Compute column-level diffs between two versions of a record."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.values import quoted, to_struct
from hireledger.operators.merge import get_tracked_columns
from hireledger.operators.versions import current_versions


def _map_changed_fields(old: str, new: str, field_exprs: dict[str, str]) -> Column:
    """Build an array with the given SQL expression for each field that differs between two struct columns."""
    diff_exprs = [
        f"IF({old}.{quoted(name)} <=> {new}.{quoted(name)}, NULL, {expr})"
        for name, expr in field_exprs.items()
    ]
    return F.expr(f"array_compact(array({', '.join(diff_exprs)}))")


def differing_columns(old: str, new: str, columns: Sequence[str]) -> Column:
    """Return the sorted names of fields that differ between two struct columns, using null-safe equality."""
    return _map_changed_fields(
        old, new, {name: f"'{name}'" for name in sorted(columns)}
    )


def _explode_changed_fields(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit one row per field that differs between the ``old`` and ``new`` structs, with the other columns first."""
    diff_structs = {
        name: f"""struct('{name}' AS column_name, CAST(old.{quoted(name)} AS STRING) AS old_value,
                         CAST(new.{quoted(name)} AS STRING) AS new_value)"""
        for name in columns
    }
    return (
        pairs.filter("old != new")
        .select(
            *pairs.drop("old", "new").columns,
            F.inline(_map_changed_fields("old", "new", diff_structs)),
        )
        .withColumn(
            "severity",
            F.expr("IF(column_name RLIKE '(?i)date', 'possible', 'definite')"),
        )
    )


def column_diff(
    batch: DataFrame, current: DataFrame, key: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row per changed column for keys present on both sides, with old and new values as strings.

    Values are compared in their native types. ``severity`` is ``possible`` if the column name contains
    "date", since such differences often come from a format change, and ``definite`` otherwise.
    """
    tracked = get_tracked_columns(batch, current, key, ignore)
    values = to_struct(tracked)
    return _explode_changed_fields(
        batch.select(key, values.alias("new")).join(
            current.select(key, values.alias("old")), key
        ),
        tracked,
    )


def changed_cells(
    new_versions: DataFrame, history: DataFrame, key: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Return the ``column_diff`` of each new version against its predecessor, dated by ``run_date``."""
    tracked = get_tracked_columns(new_versions, history, key, ignore)
    values = to_struct(tracked).alias("new")
    versions = new_versions.select(
        key, F.col("effective_date").alias("run_date"), values
    ).unionByName(
        current_versions(history, key).select(key, values), allowMissingColumns=True
    )
    # The stored version has a null run date, so it sorts first. After it, each key has at most one row per day.
    return _explode_changed_fields(
        versions.withColumn(
            "old", F.lag("new").over(Window.partitionBy(key).orderBy("run_date"))
        ),
        tracked,
    )
