"""Tests for timelines and as-of joins on overlapping and invalid versions, against a day-by-day reference."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from hireledger.operators.timeline import (
    join_as_of,
    merge_adjacent_periods,
    build_timeline,
)
from hireledger.plans.reports.changes import build_owner_timeline
from hireledger.session import GROUP_ROWS_CONF
from tests.builders import OPEN_END, make_df
from tests.compare import assert_same_rows
from tests.shuffles import measure_shuffle

# The range spans several date buckets and crosses 1970-01-01 to cover negative epoch days.
DAYS = [date(1969, 1, 1) + timedelta(offset) for offset in range(900)]
UNTIL = DAYS[800]
KEYS = [f"k{i}" for i in range(30)]

JOB_HISTORY_SCHEMA = (
    "row_no bigint, job_id string, owner_id string, effective_date date, end_date date"
)
USER_HISTORY_SCHEMA = "row_no bigint, user_id string, manager_id string, active boolean, effective_date date, end_date date"


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(11)
    rows = []
    for row_no in range(240):
        start = rng.choice(DAYS[::7])
        end = rng.choice(
            [
                OPEN_END,
                None,
                start,
                start + timedelta(rng.randint(-5, 40)),
                rng.choice(DAYS),
            ]
        )
        key = rng.choice([KEYS[0], rng.choice(KEYS), rng.choice(KEYS)])
        rows.append(
            (
                row_no,
                key,
                rng.choice([None, "Open", "Hold"]),
                rng.choice([start] * 9 + [None]),
                end,
            )
        )
    return rows


@pytest.fixture(scope="module")
def history(strained, versions):
    return make_df(
        strained,
        versions,
        "row_no bigint, id string, status string, effective_date date, end_date date",
    )


def get_version_as_of(versions, key, as_of_date):
    """Return the (row_no, status) of the key's latest version valid on ``as_of_date``, or None."""
    valid_versions = [
        (start, row_no, status)
        for row_no, version_key, status, start, end in versions
        if version_key == key
        and as_of_date
        and start
        and end
        and start <= as_of_date <= end
    ]
    return max(valid_versions)[1:] if valid_versions else None


def test_status_periods_match_daily_lookups(history, versions):
    expected = []
    for key in KEYS:
        status_by_date = {
            as_of_date: (get_version_as_of(versions, key, as_of_date) or [0, "absent"])[
                1
            ]
            for as_of_date in DAYS
            if as_of_date <= UNTIL
        }
        for status, group in groupby(status_by_date, status_by_date.get):
            days = list(group)
            expected += [] if status == "absent" else [(key, days[0], days[-1], status)]
    assert_same_rows(
        merge_adjacent_periods(
            build_timeline(history, "id", ["status"], UNTIL), "id", ["status"]
        ),
        expected,
    )


@pytest.mark.parametrize("group_rows", [1, 12, 1000])
def test_owner_periods_match_daily_lookups(strained, versions, group_rows):
    rng = random.Random(13)
    owners = [None, "nobody", *KEYS[:5]]
    user_attributes = [
        (manager, active) for manager in (None, "boss") for active in (None, True)
    ]
    edge_case_versions = [
        (row_no, None if key == KEYS[-1] else key, start, end)
        for row_no, key, _, start, end in versions
    ]
    jobs = [
        (row_no, key, rng.choice(owners), start, end)
        for row_no, key, start, end in edge_case_versions
    ]
    users = [
        (row_no, key, rng.choice(user_attributes), start, end)
        for row_no, key, start, end in edge_case_versions
    ]

    def get_owner_as_of(job_id, as_of_date):
        if job_version := get_version_as_of(jobs, job_id, as_of_date):
            user_version = job_version[1] and get_version_as_of(
                users, job_version[1], as_of_date
            )
            return job_version[1], *(user_version[1] if user_version else (None, None))

    expected = []
    for job_id in [None, *KEYS]:
        owner_by_date = {
            as_of_date: get_owner_as_of(job_id, as_of_date)
            for as_of_date in DAYS
            if as_of_date <= UNTIL
        }
        periods = (
            (values, list(days))
            for values, days in groupby(owner_by_date, owner_by_date.get)
        )
        expected += [
            (job_id, days[0], days[-1], *values) for values, days in periods if values
        ]
    session = strained.newSession()
    session.conf.set(GROUP_ROWS_CONF, str(group_rows))
    user_rows = [
        (row_no, key, *attributes, start, end)
        for row_no, key, attributes, start, end in users
    ]
    dfs_with_duplicates = make_df(
        session, jobs + jobs[::9], JOB_HISTORY_SCHEMA
    ), make_df(session, user_rows + user_rows[::9], USER_HISTORY_SCHEMA)
    assert_same_rows(build_owner_timeline(*dfs_with_duplicates, UNTIL), expected)


def test_shuffle_row_count_is_independent_of_version_duration(strained):
    def measure_timeline_shuffle(start):
        jobs_df = make_df(
            strained, [(1, "job", "user", start, OPEN_END)], JOB_HISTORY_SCHEMA
        )
        users_df = make_df(
            strained, [(1, "user", "boss", True, start, OPEN_END)], USER_HISTORY_SCHEMA
        )
        return measure_shuffle(
            strained, lambda: build_owner_timeline(jobs_df, users_df, UNTIL).collect()
        )

    long_metrics = measure_timeline_shuffle(DAYS[0])
    short_metrics = measure_timeline_shuffle(UNTIL)
    assert (
        long_metrics.rows_written
        == long_metrics.rows_read
        == short_metrics.rows_written
        > 0
    )


def test_as_of_join_returns_latest_valid_version(strained, history, versions):
    rng = random.Random(12)
    days = [None, OPEN_END, date(1900, 1, 1), *DAYS[::5]]
    lookups = [
        (lookup_id, rng.choice([None, "nobody", *KEYS]), rng.choice(days))
        for lookup_id in range(1500)
    ]
    lookups_df = make_df(strained, lookups, "ask int, id string, day date")
    joined_df = join_as_of(
        lookups_df,
        history,
        "id",
        ["row_no", "status"],
        "day",
        spread_by="ask",
        name="then",
    )
    assert_same_rows(
        joined_df,
        [(*lookup, get_version_as_of(versions, *lookup[1:])) for lookup in lookups],
    )
