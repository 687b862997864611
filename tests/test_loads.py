"""Test load side outputs (counts, rejects and exports), crash recovery and idempotency."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hireledger.entities import JOBS, USERS
from hireledger.errors import ColumnMismatchError, TableExistsError
from hireledger.plans.loads import history
from hireledger.sources.exports import read_export
from hireledger.sources.warehouse import Warehouse
from tests.builders import DAY, OPEN_END, day, page, make_extract_row, version
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, stop_before_publishing

EARLIER = day(-30)

EXPECTED_HISTORY = [
    ("changed", "Pending", day(-60), day(-31)),
    ("changed", "Open", EARLIER, day(-1)),
    ("changed", "Closed", DAY, OPEN_END),
    ("same", "Open", EARLIER, OPEN_END),
    ("new", "Open", DAY, OPEN_END),
    ("ahead", "Open", day(5), OPEN_END),
]


@pytest.fixture(params=["spark", "strained"])
def jobs(request, folder, warehouse):
    """Return a source with one job per merge outcome and its warehouse, under small- and large-table settings."""
    folder.dump(
        JOBS,
        version(JOBS, "changed", day(-60), day(-31), status="Pending"),
        version(JOBS, "changed", EARLIER, "12/31/9999", status="Open"),
        version(
            JOBS,
            "same",
            EARLIER,
            status="Open",
            city="",
            fee_amount=0.1 + 0.2,
            fte=float("nan"),
        ),
        version(JOBS, "ahead", day(5), status="Open"),
    )
    folder.land(
        JOBS,
        make_extract_row(JOBS, "changed", status="Hold"),
        make_extract_row(JOBS, "changed", minute=1, status="Closed"),
        make_extract_row(JOBS, "same", status="Open", fee_amount=0.3, days_open=99),
        make_extract_row(JOBS, "new", status="Open"),
        make_extract_row(JOBS, "ahead", status="Closed"),
        make_extract_row(JOBS, "unreadable", open_date="TBD"),
        make_extract_row(JOBS, "missed", on=-3, landed=0, status="Open"),
    )
    warehouse.adopt_dumps(folder.source, JOBS)
    session = request.getfixturevalue(request.param)
    return replace(folder.source, spark=session), replace(warehouse, spark=session)


def read_status_history(warehouse):
    return warehouse.history(JOBS).read("status").drop("row_no")


def read_jobs_export(warehouse):
    return read_export(warehouse.spark, warehouse.exports, JOBS.name, DAY)


def test_daily_load_produces_counts_rejects_and_export(jobs, warehouse):
    counts = history.load_jobs(*jobs, DAY).counts
    assert_same_rows(read_status_history(warehouse), EXPECTED_HISTORY)
    assert (
        counts["unchanged_keys"],
        counts["closed_rows"],
        counts["appended_rows"],
    ) == (1, 1, 2)
    assert_same_rows(
        warehouse.rejects(JOBS).read().select("job_id", "reject_reason"),
        [
            ("unreadable", "unreadable open_date: TBD"),
            ("ahead", "an open version starts later, on 2025-11-02"),
        ],
    )
    assert len(read_jobs_export(warehouse).columns) == 78
    history_df = warehouse.history(JOBS).read().drop("row_no")
    assert_same_rows(
        read_jobs_export(warehouse), history_df.filter(F.col("effective_date") == DAY)
    )


def test_crashed_load_leaves_history_unchanged_and_reruns_add_no_duplicates(
    jobs, folder, warehouse
):
    original_rows = read_status_history(warehouse).collect()
    with pytest.raises(SimulatedCrash), stop_before_publishing("jobs"):
        history.load_jobs(*jobs, DAY)
    assert_same_rows(read_status_history(warehouse), original_rows)
    history.load_jobs(*jobs, DAY)
    folder.land(JOBS, make_extract_row(JOBS, "straggler", status="Open"))
    history.load_jobs(*jobs, DAY)
    assert_same_rows(
        read_status_history(warehouse),
        [*EXPECTED_HISTORY, ("straggler", "Open", DAY, OPEN_END)],
    )
    assert_same_rows(
        read_jobs_export(warehouse).select("job_id"),
        [("changed",), ("new",), ("straggler",)],
    )
    assert warehouse.rejects(JOBS).read().count() == 2


def test_daily_loads_preserve_closed_partition_and_match_catch_up(
    jobs, folder, warehouse, tmp_path
):
    folder.land(
        JOBS,
        make_extract_row(JOBS, "changed", on=1, status="Open"),
        make_extract_row(JOBS, "new", on=9, status="Hold"),
    )
    history.load_jobs(*jobs, DAY)
    closed_partition = warehouse.table("jobs").parts["closed"]
    assert (
        warehouse.history(JOBS)
        .read_active()
        .filter(F.col("end_date") != OPEN_END)
        .isEmpty()
    )
    history.load_jobs(*jobs, day(1))
    assert warehouse.table("jobs").parts["closed"] == closed_partition
    assert warehouse.table("jobs").parts.keys() == {
        "open",
        "closed",
        f"closed-on-{DAY}",
        f"closed-on-{day(1)}",
    }
    ordered_df = (
        warehouse.history(JOBS)
        .read("status")
        .filter("job_id = 'changed'")
        .orderBy("row_no")
    )
    assert [row.status for row in ordered_df.collect()] == [
        "Pending",
        "Open",
        "Closed",
        "Open",
    ]

    catch_up_warehouse = Warehouse(warehouse.spark, str(tmp_path / "other"))
    catch_up_warehouse.adopt_dumps(folder.source, JOBS)
    history.catch_up(JOBS, folder.source, catch_up_warehouse, DAY, day(3))
    assert_same_rows(
        read_status_history(catch_up_warehouse), read_status_history(warehouse)
    )
    assert (
        catch_up_warehouse.history(JOBS).loaded_through
        == warehouse.history(JOBS).loaded_through
        == day(1)
    )
    assert (
        history.catch_up(JOBS, folder.source, catch_up_warehouse).counts["batch_keys"]
        == 1
    )


def test_load_raises_on_schema_mismatch_and_lists_columns(jobs, warehouse):
    table = warehouse.table("jobs")
    table.replace(table.read().withColumnRenamed("city", "town"))
    with pytest.raises(ColumnMismatchError, match=r"\['town'\].*\['city'\]"):
        history.load_jobs(*jobs, DAY)
    assert not warehouse.rejects(JOBS).exists


def test_repair_updates_only_specified_keys(jobs, warehouse):
    unaffected_rows = (
        read_status_history(warehouse).filter("job_id != 'changed'").collect()
    )
    repaired_df = history.repair_keys(
        JOBS, *jobs, ["missed", "changed", "changed", "unknown"], day(-9), DAY, DAY
    )
    assert_same_rows(repaired_df, [("missed", False), ("changed", True)])
    assert_same_rows(
        read_status_history(warehouse),
        [*unaffected_rows, *EXPECTED_HISTORY[:3], ("missed", "Open", DAY, OPEN_END)],
    )


def test_user_updates_create_at_most_one_version_per_day(folder, warehouse):
    folder.dump(USERS, version(USERS, "u1", EARLIER))
    folder.land(USERS, make_extract_row(USERS, "u1"))
    warehouse.adopt_dumps(folder.source, USERS)
    for _ in range(2):
        history.load_users(folder.source, warehouse, DAY)
        validity_df = warehouse.history(USERS).read(USERS.key).drop("row_no")
        assert_same_rows(validity_df, [("u1", EARLIER, day(-1)), ("u1", DAY, OPEN_END)])


def test_first_load_is_atomic_and_overwrites_only_with_replace(folder, warehouse):
    folder.land(
        USERS,
        make_extract_row(USERS, "u1"),
        make_extract_row(USERS, "u2", last_viewed_date="never"),
        make_extract_row(USERS, "u3", on=1),
    )
    with pytest.raises(SimulatedCrash), stop_before_publishing("users"):
        history.first_load(USERS, folder.source, warehouse, DAY)
    assert not warehouse.table("users").exists
    assert history.first_load(USERS, folder.source, warehouse, DAY) == 1
    with pytest.raises(TableExistsError):
        history.first_load(USERS, folder.source, warehouse, day(1))
    assert warehouse.rejects(USERS).read().select("user_id").collect() == [("u2",)]
    assert (
        history.first_load(USERS, folder.source, warehouse, day(1), replace=True) == 2
    )
