"""Assertions for comparing DataFrames and checking queries against their DuckDB reference SQL."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireledger.plans.expected import expected_sql


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding floats so summation order does not matter."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_table(actual: DataFrame, schema: str, *rows: tuple) -> None:
    """Assert that the DataFrame has exactly the given columns, types and rows."""
    assert actual.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_same_rows(actual, rows)


def _column_types(rows: list[tuple]) -> list[set[type]]:
    return [set(map(type, column)) for column in zip(*rows)]


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> None:
    result_df = query(spark, data_dir)
    expected_columns, expected_rows = run_sql(expected_sql(query), data_dir)
    assert result_df.columns == expected_columns
    actual_rows = result_df.collect()
    assert_same_rows(actual_rows, expected_rows)
    # Compare types too, because Python treats 1, 1.0, Decimal(1) and True as equal.
    assert _column_types(actual_rows) == _column_types(expected_rows)
