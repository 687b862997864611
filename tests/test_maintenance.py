"""Test that maintenance jobs preserve the table schema and are idempotent."""

from datetime import date

import pytest

from hireledger.entities import JOBS, PLACEMENTS, USERS, VERSIONED
from hireledger.plans.audits.history import find_integrity_violations
from hireledger.plans.loads.history import load_users
from hireledger.plans.maintenance import retention, upkeep
from tests.builders import DAY, OPEN_END, day, make_extract_row, version
from tests.compare import assert_same_rows
from tests.odd_data import write_edge_case_tables
from tests.stops import SimulatedCrash, stop_before_publishing

MAINTENANCE_OPERATIONS = {
    "retype": lambda source, target: upkeep.retype_history(USERS, target),
    "close vanished": lambda source, target: upkeep.close_vanished(
        USERS, source, target, DAY
    ),
    "refresh untracked": lambda source, target: upkeep.refresh_untracked(
        USERS, source, target, DAY
    ),
    "roll back": lambda source, target: upkeep.roll_back(
        USERS, target, date(2025, 1, 1)
    ),
    "rebuild end dates": lambda source, target: upkeep.rebuild_end_dates(USERS, target),
    "enforce dates": lambda source, target: upkeep.enforce_dates(USERS, target),
}


@pytest.fixture
def odd(folder, warehouse):
    write_edge_case_tables(folder, seed=2)
    warehouse.adopt_dumps(folder.source, *VERSIONED)
    return folder.source, warehouse


@pytest.mark.parametrize("job", MAINTENANCE_OPERATIONS)
def test_maintenance_job_is_idempotent(odd, warehouse, job):
    original_dtypes = warehouse.history(USERS).read().dtypes
    MAINTENANCE_OPERATIONS[job](*odd)
    first_run_tables = {
        name: warehouse.table(name).read()
        for name in warehouse.table_names()
        if name.startswith("users")
    }
    assert first_run_tables["users"].dtypes == original_dtypes
    MAINTENANCE_OPERATIONS[job](*odd)
    for name, expected_df in first_run_tables.items():
        assert_same_rows(warehouse.table(name).read(), expected_df)


def test_date_repairs_restore_integrity_without_losing_rows(odd, warehouse):
    def get_violation_flags():
        violations_df = find_integrity_violations(
            warehouse.history(USERS).read(), USERS.key
        )
        return violations_df.selectExpr(
            "sum(undated + reversed + overlapping) > 0", "sum(gaps) > 0"
        ).first()

    row_numbers_df = warehouse.table("users").read().select("row_no")
    assert get_violation_flags() == (True, True)
    upkeep.enforce_dates(USERS, warehouse)
    assert not get_violation_flags()[0]
    upkeep.rebuild_end_dates(USERS, warehouse)
    assert not any(get_violation_flags())
    valid_df, dropped_df = (
        warehouse.table(name).read() for name in ("users", "users_dropped")
    )
    assert_same_rows(
        valid_df.select("row_no").union(dropped_df.select("row_no")), row_numbers_df
    )
    assert dropped_df.filter("reject_reason IS NULL").isEmpty()
    partitions = warehouse.table("users").parts
    assert upkeep.enforce_dates(USERS, warehouse).first() == (valid_df.count(), 0, 0)
    assert warehouse.table("users").parts == partitions


@pytest.mark.parametrize("migrated", [False, True])
def test_refresh_untracked_updates_only_current_versions(folder, warehouse, migrated):
    expected_versions = [
        ("a", day(-9), day(-5), 1.0),
        ("a", day(-9), day(-5), 1.0),
        ("a", day(-4), OPEN_END, 1.0),
        ("a", day(-4), OPEN_END, 7.0),
        ("a", day(-2), None, 1.0),
        ("undated", None, OPEN_END, None),
        ("ended", day(-9), day(-5), 1.0),
        ("vanished", day(-9), OPEN_END, 1.0),
        (None, day(-9), OPEN_END, 1.0),
    ]
    folder.dump(
        JOBS,
        *(
            version(JOBS, key, start, end, days_open=1.0)
            for key, start, end, _ in expected_versions
        )
    )
    folder.land(
        JOBS,
        make_extract_row(JOBS, "undated"),
        *(make_extract_row(JOBS, key, days_open=7) for key in ("a", "a", "ended", None))
    )
    warehouse.adopt_dumps(folder.source, JOBS)
    if migrated:
        upkeep.retype_history(JOBS, warehouse)
    before_df = warehouse.history(JOBS).read()
    with pytest.raises(SimulatedCrash), stop_before_publishing("jobs"):
        upkeep.refresh_untracked(JOBS, folder.source, warehouse, DAY)
    assert_same_rows(warehouse.history(JOBS).read(), before_df)
    assert_same_rows(
        upkeep.refresh_untracked(JOBS, folder.source, warehouse, DAY),
        [(4, True), (6, True)],
    )
    after_df = warehouse.table("jobs").read()
    assert_same_rows(after_df.drop(*JOBS.untracked), before_df.drop(*JOBS.untracked))
    assert_same_rows(
        after_df.select("job_id", "effective_date", "end_date", "days_open"),
        expected_versions,
    )
    assert warehouse.history(JOBS).is_migrated


def test_rollback_reverts_load(folder, warehouse):
    folder.dump(USERS, version(USERS, "u1", day(-9), title="Recruiter"))
    folder.land(
        USERS,
        make_extract_row(USERS, "u1", title="Lead"),
        make_extract_row(USERS, "u2"),
    )
    warehouse.adopt_dumps(folder.source, USERS)
    before_df = warehouse.history(USERS).read()
    load_users(folder.source, warehouse, DAY)
    upkeep.roll_back(USERS, warehouse, day(-1))
    assert_same_rows(warehouse.history(USERS).read(), before_df)
    assert warehouse.history(USERS).loaded_days == {}


def test_purge_recovers_from_crash_between_table_commits(folder, warehouse):
    folder.dump(
        JOBS,
        version(JOBS, "deleted", day(-9), day(-5)),
        version(JOBS, "deleted", day(-4), is_deleted="1"),
        version(JOBS, "revived", day(-9), day(-5), is_deleted="1"),
        version(JOBS, "revived", day(-4)),
    )
    folder.dump(
        PLACEMENTS,
        *(
            version(PLACEMENTS, "p", DAY, job=job)
            for job in ("deleted", "revived", None)
        )
    )
    warehouse.adopt_dumps(folder.source, JOBS, PLACEMENTS)

    def purge():
        return retention.purge_deleted(
            warehouse.history(JOBS), warehouse.history(PLACEMENTS)
        )

    with pytest.raises(SimulatedCrash), stop_before_publishing("jobs"):
        purge()
    assert purge() == {"placements": 0, "jobs": 2}
    assert_same_rows(
        warehouse.table("placements").read().select("job"), [("revived",), (None,)]
    )
    assert_same_rows(
        warehouse.table("jobs").read().select("job_id"), [("revived",)] * 2
    )
