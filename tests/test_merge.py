"""Tests for the SCD2 merge: individual rules, and multi-day batches against a row-by-row reference."""

from itertools import count

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hireledger.errors import ColumnMismatchError
from hireledger.operators import merge
from hireledger.operators.diff import column_diff
from hireledger.operators.relational import update_columns, changed_between, upsert
from tests.builders import DAY, OPEN_END, day, make_df
from tests.compare import assert_same_rows

HISTORY_SCHEMA = (
    "row_no bigint, id string, fee int, seen int, effective_date date, end_date date"
)
BATCH_SCHEMA = "id string, fee int, seen int"
EARLIER = day(-9)


def create_history_df(spark, versions):
    return make_df(
        spark,
        [(row_no, *version) for row_no, version in enumerate(versions, 1)],
        HISTORY_SCHEMA,
    )


MERGE_CASES = {
    "a new key is appended": ([], [("a", 1, 0)], [("a", 1, 0, DAY, OPEN_END)]),
    "a change closes only the open version and carries ignored columns": (
        [("a", 0, 0, day(-20), day(-10)), ("a", 1, 0, EARLIER, OPEN_END)],
        [("a", None, 7)],
        [
            ("a", 0, 0, day(-20), day(-10)),
            ("a", 1, 0, EARLIER, day(-1)),
            ("a", None, 7, DAY, OPEN_END),
        ],
    ),
    "null equals null and ignored columns go stale": (
        [("a", None, 0, EARLIER, OPEN_END)],
        [("a", None, 7)],
        None,
    ),
    "an empty batch changes nothing": (
        [("a", 1, 0, EARLIER, OPEN_END), ("b", 1, 0, None, None)],
        [],
        None,
    ),
    "a version of the same day is replaced": (
        [("a", 1, 0, DAY, OPEN_END)],
        [("a", 2, 0)],
        [("a", 2, 0, DAY, OPEN_END)],
    ),
    "a row older than the open version is rejected": (
        [("a", 1, 0, day(1), OPEN_END)],
        [("a", 2, 0)],
        None,
    ),
    "a row without a key is rejected": ([], [(None, 2, 0)], None),
    "two open versions are mended even if both are equal": (
        [("a", 1, 0, EARLIER, OPEN_END), ("a", 1, 0, None, OPEN_END)],
        [("a", 1, 0)],
        [
            ("a", 1, 0, EARLIER, day(-1)),
            ("a", 1, 0, None, day(-1)),
            ("a", 1, 0, DAY, OPEN_END),
        ],
    ),
    "the latest of a key's rows wins": (
        [],
        [("a", 1, 1), ("a", 3, 5), ("a", 2, 2)],
        [("a", 3, 5, DAY, OPEN_END)],
    ),
}


@pytest.mark.parametrize("rule", MERGE_CASES)
def test_merge_rule(spark, rule):
    before, batch, after = MERGE_CASES[rule]
    merged_df = merge.scd2_merge(
        create_history_df(spark, before),
        make_df(spark, batch, BATCH_SCHEMA),
        "id",
        DAY,
        ["seen"],
        ["seen"],
    )
    assert_same_rows(merged_df.drop("row_no"), before if after is None else after)


def test_merge_without_comparison_versions_every_row(spark):
    history_df = create_history_df(spark, [("a", 1, 0, EARLIER, OPEN_END)])
    batch_df = make_df(spark, [("a", 1, 0), ("b", 1, 0)], BATCH_SCHEMA)
    merged_rows = merge.scd2_merge(
        history_df, batch_df, "id", DAY, compare=False
    ).collect()
    assert sorted((row.id, row.end_date) for row in merged_rows) == [
        ("a", day(-1)),
        ("a", OPEN_END),
        ("b", OPEN_END),
    ]
    new_row_numbers = {row.row_no for row in merged_rows if row.effective_date == DAY}
    assert len(new_row_numbers) == 2 and min(new_row_numbers) > 1


def test_matches_columns_by_name_and_reports_mismatches(spark):
    history_df = create_history_df(spark, [("a", 1, 2, EARLIER, OPEN_END)])
    reordered_df = make_df(spark, [(2, 1, "a")], "seen int, fee int, id string")
    assert_same_rows(merge.scd2_merge(history_df, reordered_df, "id", DAY), history_df)
    renamed_df = reordered_df.withColumnRenamed("fee", "price")
    for operation in (
        lambda: merge.scd2_merge(history_df, renamed_df, "id", DAY),
        lambda: column_diff(renamed_df, history_df, "id"),
    ):
        with pytest.raises(ColumnMismatchError) as exc_info:
            operation()
        assert (exc_info.value.missing, exc_info.value.unexpected) == (
            ["fee"],
            ["price"],
        )


def merge_row_by_row(versions, updates):
    """Return one key's (fee, start, end) versions after merging its updates one day at a time."""
    for effective_date, (fee, reject_reason) in sorted(updates.items()):
        open_versions = [version for version in versions if version[2] == OPEN_END]
        is_stale = any(
            start and start > effective_date for _, start, _ in open_versions
        )
        if (
            reject_reason
            or is_stale
            or [version[0] for version in open_versions] == [fee]
        ):
            continue
        closed_versions = [
            (old_fee, start, effective_date - (DAY - day(-1)))
            for old_fee, start, _ in open_versions
            if start != effective_date
        ]
        versions = [
            *(version for version in versions if version[2] != OPEN_END),
            *closed_versions,
            (fee, effective_date, OPEN_END),
        ]
    return versions


FEES = st.sampled_from([None, 1, 2])
DAYS = st.integers(-2, 5).map(day)
KEY_SCENARIOS = st.tuples(
    st.lists(
        st.tuples(
            FEES, st.none() | DAYS, st.sampled_from([OPEN_END, OPEN_END, None, DAY])
        ),
        max_size=4,
    ),
    st.dictionaries(
        DAYS, st.tuples(FEES, st.sampled_from([None, None, "unreadable"])), max_size=6
    ),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(stories=st.lists(KEY_SCENARIOS, min_size=40, max_size=60))
def test_multi_day_merge_matches_sequential_daily_merges(strained, stories):
    versions, batch_rows, expected = [], [], []
    for key, (stored_versions, updates) in zip(map(str, count()), stories):
        versions += [(key, fee, 0, start, end) for fee, start, end in stored_versions]
        batch_rows += [
            (key, fee, 0, effective_date, reject_reason)
            for effective_date, (fee, reject_reason) in updates.items()
        ]
        expected += [
            (key, fee, 0, start, end)
            for fee, start, end in merge_row_by_row(stored_versions, updates)
        ]
    history_df = create_history_df(strained, versions)
    batch_df = make_df(
        strained,
        batch_rows,
        f"{BATCH_SCHEMA}, effective_date date, reject_reason string",
    )
    merged_rows = merge.apply_changes(
        history_df, merge.classify_days(batch_df, history_df, "id"), "id"
    ).collect()
    assert_same_rows([row[1:] for row in merged_rows], expected)
    assert len({row.row_no for row in merged_rows}) == len(merged_rows)


def test_upsert_replaces_entire_rows_with_optional_ordering(spark):
    target_df = make_df(spark, [("a", 1, 5), ("b", 1, 5), ("c", 1, 5)], BATCH_SCHEMA)
    batch_df = make_df(spark, [("a", None, 6), ("b", 2, 4), ("d", 3, 1)], BATCH_SCHEMA)
    assert_same_rows(
        upsert(target_df, batch_df, "id"),
        [("a", None, 6), ("b", 2, 4), ("c", 1, 5), ("d", 3, 1)],
    )
    assert_same_rows(
        upsert(target_df, batch_df, "id", ["seen"]),
        [("a", None, 6), ("b", 1, 5), ("c", 1, 5), ("d", 3, 1)],
    )


def test_update_columns_overwrites_with_nulls_and_keeps_unmatched_rows(spark):
    target_df = make_df(spark, [("a", 1, 5), ("b", 2, 5)], BATCH_SCHEMA)
    updates_df = make_df(spark, [("a", None), ("z", 9)], "id string, seen int")
    assert_same_rows(
        update_columns(target_df, updates_df, "id"), [("a", 1, None), ("b", 2, 5)]
    )


def test_change_window_includes_start_by_default_and_excludes_end(spark):
    df = make_df(
        spark, [(10, 0), (0, 19), (20, 9), (None, 15)], "created int, modified int"
    )
    timestamp_columns = ["created", "modified"]
    assert_same_rows(
        changed_between(df, timestamp_columns, 10, 20), [(10, 0), (0, 19), (None, 15)]
    )
    assert_same_rows(
        changed_between(df, timestamp_columns, 10, 20, include_start=False),
        [(0, 19), (None, 15)],
    )
