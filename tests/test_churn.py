"""Test that column churn compares strings exactly and shuffles fewer bytes than the input versions would."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hireledger.entities import JOBS
from hireledger.plans.reports.changes import compute_column_churn
from hireledger.sources.landing import Landing
from tests.builders import OPEN_END, make_df
from tests.compare import assert_same_rows
from tests.shuffles import measure_shuffle

MONTH = date(2025, 1, 1)
NARROW_JOBS = JOBS.only(["name", "city", "fte"])


def history(session, *versions):
    """Build a history DataFrame from ordered (key, name, city, fte) tuples, with name and city given as bytes."""
    rows = [
        (row_no, MONTH, OPEN_END, *values) for row_no, values in enumerate(versions)
    ]
    schema = "row_no bigint, effective_date date, end_date date, job_id string, name binary, city binary, fte double"
    return make_df(session, rows, schema).withColumns(
        {name: F.col(name).cast("string") for name in ("name", "city")}
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_strings_null_keys_and_duplicate_versions(request, session):
    # Synthetic values; the last three are deliberately invalid UTF-8.
    names = [
        None,
        b"",
        b" ",
        b"null",
        b'","',
        b"\n",
        b"\\n",
        b"\0",
        "\ufffd".encode(),
        b"\xff",
        b"\xfe",
        b"\xc3",
    ]
    name_changes = [
        (key, name, b"x", 1.0)
        for key in ("a", None)
        for name in names
        for _ in range(2)
    ]
    column_swap = [("moved", b"x", None, None), ("moved", None, b"x", None)]
    fte_changes = [("resized", b"\xff", None, fte) for fte in (None, 0.0, -0.0, 1.0)]
    versions = history(
        request.getfixturevalue(session),
        *name_changes,
        *column_swap,
        *fte_changes,
        ("empty", None, None, None),
    )
    assert_same_rows(
        compute_column_churn(versions, NARROW_JOBS),
        [(MONTH, "name", 23, 2, 22), (MONTH, "city", 1, 1, 0), (MONTH, "fte", 2, 1, 2)],
    )


@pytest.mark.parametrize("length", [20_000_000, 20_000_001])
def test_detects_change_in_row_with_very_long_string(spark, length):
    versions = history(spark, ("a", b"x", b"old", None), ("a", b"x", b"new", None))
    long_names = versions.withColumn("name", F.repeat("name", length))
    assert_same_rows(
        compute_column_churn(long_names, NARROW_JOBS), [(MONTH, "city", 1, 1, 1)]
    )


@pytest.mark.parametrize("column", ["name", "fte"])
def test_entity_with_only_string_or_only_non_string_columns(spark, column):
    versions = history(spark, ("a", b"old", None, 1.0), ("a", b"new", None, 2.0))
    assert_same_rows(
        compute_column_churn(versions, JOBS.only([column])), [(MONTH, column, 1, 1, 1)]
    )


def test_row_size_is_reduced_before_shuffle(spark, data_root):
    versions = Landing(spark, f"{data_root}/sf0.01").history(JOBS)
    baseline_writer = (
        versions.select(JOBS.key, *JOBS.tracked)
        .repartition(JOBS.key)
        .write.format("noop")
        .mode("append")
    )
    baseline_bytes = measure_shuffle(spark, baseline_writer.save).bytes_written
    assert (
        measure_shuffle(
            spark, compute_column_churn(versions, JOBS).collect
        ).bytes_written
        < 0.9 * baseline_bytes
    )
