"""Tests for lossless round trips and atomic writes of published tables, CSV exports and backups."""

import itertools
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from hireledger.errors import (
    ColumnMismatchError,
    ConcurrentWriteError,
    TableExistsError,
    TableNotFoundError,
)
from hireledger.sources.backups import backup_tables, read_backup, restore_table
from hireledger.sources.exports import export_changes, read_export
from hireledger.sources.tables import read_table
from tests.builders import DAY, OPEN_END, day, make_df
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_before_publishing

NOTES_SCHEMA = "id int, note string"


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, warehouse):
    table = warehouse.table("notes")
    assert table.create(make_df(spark, [(1, "a"), (2, "b")], NOTES_SCHEMA)) == 2
    snapshot_df = table.read()
    assert table.replace(table.read().filter("id = 2").selectExpr("note AS text")) == 1
    assert read_table(spark, table.path).collect() == [("b",)]
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.table("notes").create(make_df(spark, [(1, "a")], NOTES_SCHEMA))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "int(id)", "IF(id = 99, raise_error('lost'), 'x') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.table("notes").replace(failing_df)
    with pytest.raises(ZeroDivisionError):
        warehouse.table("notes").replace(
            make_df(spark, [], NOTES_SCHEMA), alongside=[lambda: 1 / 0]
        )
    assert warehouse.table("notes").read().collect() == [(1, "a")]


def test_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.table("notes")
    second_writer = warehouse.table("notes")
    with pytest.raises(TableNotFoundError):
        first_writer.read()
    first_writer.append(make_df(spark, [(1, "a")], NOTES_SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_df(spark, [(2, "b")], NOTES_SCHEMA))
    with pytest.raises(TableExistsError):
        warehouse.table("notes").create(make_df(spark, [(3, "c")], NOTES_SCHEMA))
    assert warehouse.table("notes").read().collect() == [(1, "a")]


def test_create_rejects_path_with_existing_parquet_files(spark, warehouse):
    df = make_df(spark, [(1, "a")], NOTES_SCHEMA)
    table = warehouse.table("notes")
    df.write.parquet(table.path)
    with pytest.raises(TableExistsError):
        table.create(df)
    assert read_table(spark, table.path).collect() == [(1, "a")]


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, warehouse):
    table = warehouse.table("notes")
    table.create(make_df(spark, [(1, "a")], NOTES_SCHEMA))
    original_files = set(table.read().inputFiles())
    assert (
        table.append(make_df(spark, [(0, "b", 2)], "index int, note string, id int"))
        == 1
    )
    for schema in ("id int, note string, colour string", "id int"):
        with pytest.raises(ColumnMismatchError):
            table.append(make_df(spark, [], schema))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert original_files < set(table.read().inputFiles())


def test_append_daily_rerun_overwrites_only_same_date(spark, warehouse):
    for run_date, value in ((DAY, 5), (day(1), 6), (DAY, 0)):
        warehouse.table("series").append_daily(
            make_df(spark, [(run_date, value)], "effective_date date, n int"), run_date
        )
    assert_same_rows(warehouse.table("series").read(), [(DAY, 0), (day(1), 6)])


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "﻿",
        "é😀",
        "\\N",
        "null",
        "NaN",
    ]
    texts = [
        None,
        "long " * 20_000,
        *map("".join, itertools.product(fragments, repeat=3)),
    ]
    df = make_df(
        spark,
        [(text, text, text) for text in texts],
        "first string, middle string, last string",
    )
    export_changes(df, str(tmp_path), "notes", DAY)
    assert_same_rows(read_export(spark, str(tmp_path), "notes", DAY), df)


def test_csv_export_round_trips_typed_values_and_rerun_preserves_other_dates(
    strained, tmp_path
):
    rows = [
        (OPEN_END, datetime(2024, 3, 10, 2, 30), Decimal("-0.10"), 0.1 + 0.2, True),
        (None,) * 5,
    ]
    df = make_df(
        strained,
        rows,
        "ends date, at timestamp_ntz, fee decimal(18,2), fte double, paid boolean",
    )
    root = str(tmp_path)
    for run_date, export_df in ((DAY, df), (day(1), df), (day(1), df.limit(0))):
        export_dir = export_changes(export_df, root, "jobs", run_date)
    assert_same_rows(read_export(strained, root, "jobs", DAY), df)
    assert read_export(strained, root, "jobs", day(1)).isEmpty()
    assert next(Path(export_dir).glob("*.csv")).read_text() == "ends,at,fee,fte,paid\n"


def test_restore_recovers_rows_and_metadata_of_selected_backup(
    spark, warehouse, tmp_path
):
    root = str(tmp_path / "backups")
    table = warehouse.table("notes")
    rows = [
        (float("nan"), ""),
        (None, None),
        (0.1, ' "a",\\\r\n'),
        (0.1, ' "a",\\\r\n'),
    ]
    table.replace(
        make_df(spark, rows, "fte double, note string"),
        notes={"loaded_through": str(DAY)},
    )
    backup_tables(spark, {"notes": table}, root, DAY)
    table.replace(table.read().selectExpr("fte"), notes={"loaded_through": str(day(1))})
    backup_tables(spark, {"notes": table}, root, day(1))
    restore_table(root, DAY, "notes", table)
    assert_same_rows(table.read(), rows)
    assert table.notes == {"loaded_through": str(DAY)}
    assert read_backup(spark, root, day(1), "notes").columns == ["fte"]


def test_restore_rejects_missing_incomplete_and_corrupt_backups(
    spark, warehouse, tmp_path
):
    root = tmp_path / "backups"
    table = warehouse.table("notes")
    table.create(make_df(spark, [(1, "a")], NOTES_SCHEMA))
    with pytest.raises(SimulatedCrash), stop_before_publishing(str(day(1))):
        backup_tables(spark, {"notes": table}, str(root), day(1))
    backup_tables(spark, {"notes": table}, str(root), day(2))
    for file in (root / str(day(2))).rglob("*.parquet"):
        file.unlink()
    for backup_date in (DAY, day(1), day(2)):
        with pytest.raises(TableNotFoundError):
            restore_table(str(root), backup_date, "notes", table)
    assert table.read().collect() == [(1, "a")]
