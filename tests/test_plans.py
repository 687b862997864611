"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re
from dataclasses import replace
from unittest.mock import patch

import pytest

from hireledger.entities import JOBS, SUBMITTALS, USERS
from hireledger.operators.extracts import build_daily_batch
from hireledger.operators.versions import as_of
from hireledger.plans.audits import queries as audits
from hireledger.plans.loads import queries as loads
from hireledger.plans.loads.history import first_load, load_jobs
from hireledger.plans.logs import queries as logs
from hireledger.plans.maintenance import queries as maintenance
from hireledger.plans.reports import queries as reports
from hireledger.sources.landing import Landing
from hireledger.sources.tables import Table
from hireledger.streaming.counts import stream_inventory
from hireledger.streaming.loads import stream_submittals, stream_upserts
from tests.builders import DAY, day, page, record, make_extract_row, version
from tests.shuffles import measure_shuffle


@pytest.fixture
def source(strained, data_root):
    return Landing(strained, f"{data_root}/sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_window_filter_is_pushed_down(source, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*",
        plan_of(build_daily_batch(source.extract(JOBS), JOBS, DAY)),
    )
    assert "EqualTo(extract_date,2025-10-28)" in pushed_filters
    assert "GreaterThanOrEqual(lastmodifieddate," in pushed_filters


def test_stored_history_filters_are_pushed_down(source, warehouse, plan_of):
    first_load(USERS, Landing(warehouse.spark, source.folder), warehouse, DAY)
    users_df = warehouse.history(USERS).read().where("title = 'x'")
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", plan_of(as_of(users_df, USERS.key, DAY))
    )
    assert (
        "GreaterThanOrEqual(end_date,2025-10-28)" in pushed_filters
        and "EqualTo(title,x)" in pushed_filters
    )


@pytest.fixture
def written_plans(plan_of):
    """Capture the query plans of subsequent table writes, excluding the side outputs of a merge."""
    plans, original_stage = [], Table.stage

    def record_and_stage(table, df, *layout_args):
        if table.path.endswith(("/jobs", "/contacts", "/submittals", "_state")):
            plans.append(plan_of(df))
        return original_stage(table, df, *layout_args)

    with patch.object(Table, "stage", record_and_stage):
        yield plans


@pytest.mark.parametrize("query", [audits.job_column_diff])
def test_dry_runs_semi_join_history_before_aggregating(spark, source, capsys, query):
    query(spark, source.folder).explain()
    plan_lines = capsys.readouterr().out.rpartition("LeftSemi")[0].splitlines()
    nearest_operators = [
        line for line in plan_lines if re.search("Join|Aggregate|Exchange", line)
    ][-2:]
    assert (
        "Aggregate" in nearest_operators[0]
        and "BroadcastHashJoin" in nearest_operators[1]
    )


def test_refresh_does_not_shuffle_closed_versions(strained, folder):
    def count_shuffled_rows():
        def refresh():
            maintenance.refresh_untracked_job_columns(
                strained, str(folder.path)
            ).collect()

        return measure_shuffle(strained, refresh).rows_written

    folder.land(JOBS, make_extract_row(JOBS, "a", days_open=3))
    folder.dump(JOBS, version(JOBS, "a", DAY))
    open_only_count = count_shuffled_rows()
    folder.dump(
        JOBS, *(version(JOBS, "a", day(-age), day(-age)) for age in range(1, 100))
    )
    assert count_shuffled_rows() == open_only_count > 0


def test_submittals_batch_reads_only_affected_month_partitions(
    folder, warehouse, written_plans
):
    for months in ([1, 2, 3], [2]):
        folder.land(
            SUBMITTALS,
            page(
                [
                    record(SUBMITTALS, "a", created_date=f"2024-{month}-15")
                    for month in months
                ]
            ),
        )
        stream_submittals(folder.source.stream(SUBMITTALS), warehouse)
    assert re.findall(r"part=([\d-]+)(.)", written_plans[-1]) == [("2024-02-01", "]")]


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (
            reports.job_status_spells,
            {"row_no", "job_id", "status", "effective_date", "end_date"},
        ),
        (audits.change_window_counts, {"id", "createddate", "lastmodifieddate"}),
        (
            audits.response_completeness,
            {"response_id", "page_no", "total_size", "done", "records", "id"},
        ),
    ],
)
def test_scans_prune_unused_columns(source, plan_of, query, fields):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(query(source.spark, source.folder))
    )
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == fields


def test_funnel_prunes_unused_nested_fields(source, plan_of):
    plan = plan_of(reports.job_submittal_funnel(source.spark, source.folder))
    schemas = re.findall(r"ReadSchema: (.*records.*)", plan)
    assert schemas and not any("rejection_notes" in schema for schema in schemas)


def test_latest_rows_use_partial_aggregation_before_shuffle(source, plan_of):
    plan = plan_of(source.source(JOBS, "status"))
    assert "partial_max_by" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "query",
    [
        loads.preview_jobs_load,
        audits.current_retained_placements,
        audits.orphan_references,
        audits.reconcile_job_keys,
        reports.job_owner_timeline,
        reports.placements_point_in_time,
        reports.open_inventory_by_company,
        logs.log_problem_entries,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(source, plan_of, query):
    assert not re.search(
        r"Cartesian|NestedLoop|Python|Pandas",
        plan_of(query(source.spark, source.folder)),
    )
