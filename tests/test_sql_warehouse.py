"""Tests for the JDBC sink, using a Derby database embedded in the Spark session's JVM."""

import pytest
from py4j.protocol import Py4JJavaError

from hireledger.entities import BILLING_TERMS, USERS
from hireledger.errors import TableExistsError
from hireledger.plans.loads.sql_warehouse import (
    open_sql_warehouse,
    publish_daily,
    publish_snapshot,
)
from tests.builders import DAY, OPEN_END, day, make_df, make_extract_row, version
from tests.compare import assert_same_rows

NOTES_SCHEMA = "id string, n bigint, note string"


@pytest.fixture
def database(spark):
    with open_sql_warehouse(spark) as sql_warehouse:
        yield sql_warehouse


def test_create_append_and_truncate(spark, database):
    rows = [("a", -3, None), ("b", 4, "")]
    database.create(make_df(spark, rows, NOTES_SCHEMA), "notes", "id")
    with pytest.raises(TableExistsError):
        database.create(make_df(spark, [], NOTES_SCHEMA), "notes", "id")
    large_df = spark.range(10_500, numPartitions=1).selectExpr(
        "repeat('é', id div 10000) AS note", "id AS n", "'c' AS id"
    )
    assert database.append(large_df, "notes", "id") == 10_500
    assert_same_rows(
        database.read("notes", split_by="n"),
        make_df(spark, rows, NOTES_SCHEMA).unionByName(large_df),
    )
    database.truncate_and_load(make_df(spark, rows[:1], NOTES_SCHEMA), "notes", "id")
    assert database.read("notes").collect() == rows[:1]


def test_failed_reload_preserves_existing_rows(spark, database):
    database.create(make_df(spark, [("a", 1, "x")], NOTES_SCHEMA), "notes", "id")
    with pytest.raises(Py4JJavaError):
        database.truncate_and_load(
            make_df(spark, [("b", "red")], "id string, colour string"), "notes", "id"
        )
    assert database.read("notes").collect() == [("a", 1, "x")]


def test_snapshot_with_new_columns_replaces_table_schema(spark, database):
    for columns in (["old"], ["old"], ["new", "newer"]):
        snapshot_df = spark.range(1).selectExpr(
            "'t1' AS billing_term_id", *(f"1 AS {name}" for name in columns)
        )
        publish_snapshot(snapshot_df, BILLING_TERMS, database)
        assert [row.asDict() for row in database.read("billing_terms").collect()] == [
            snapshot_df.first().asDict()
        ]


def test_daily_load_distinguishes_padded_keys_and_is_idempotent(folder, database):
    folder.dump(
        USERS,
        version(USERS, "a", day(-9), day(-6)),
        *(version(USERS, key, day(-5)) for key in ("a", "a ")),
    )
    folder.land(
        USERS,
        make_extract_row(USERS, "a"),
        make_extract_row(USERS, "b", last_viewed_date="never"),
    )
    database.create(folder.source.history(USERS), "users", "user_id")
    for _ in range(2):
        publish_daily(USERS, folder.source, database, DAY)
        assert database.read("users_rejects").collect() == [
            ("b", DAY, "unreadable last_viewed_date: never")
        ]
        assert_same_rows(
            database.read("users").select("user_id", "effective_date", "end_date"),
            [
                ("a", day(-9), day(-6)),
                ("a", day(-5), day(-1)),
                ("a", DAY, OPEN_END),
                ("a ", day(-5), OPEN_END),
            ],
        )
