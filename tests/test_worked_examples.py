"""Test audit, archive and report queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from hireledger.entities import (
    BILLING_TERMS,
    COMPANIES,
    FEE_TIERS,
    JOBS,
    PLACEMENTS,
    SUBMITTALS,
    USERS,
)
from hireledger.functions.instants import window_bounds
from hireledger.plans.audits import queries as audits
from hireledger.plans.loads import queries as loads
from hireledger.plans.logs import queries as logs
from hireledger.plans.maintenance import queries as maintenance
from hireledger.plans.reports import queries as reports
from tests.builders import DAY, day, page, record, make_extract_row, version
from tests.compare import assert_same_rows, assert_table

EARLIER = day(-30)
CUTOFF = date(2020, 1, 1)


def entry(level, second, message, log_date=DAY):
    return f"{level} {log_date} 06:00:{second:02d},250 {message}"


def at(second):
    return datetime(2025, 10, 28, 6, 0, second, 250_000)


def test_open_placements_join_to_each_open_version_of_retained_jobs(strained, folder):
    folder.dump(
        JOBS,
        version(JOBS, "twice", EARLIER),
        version(JOBS, "twice", DAY),
        version(JOBS, "on_cutoff", EARLIER, closed_date="1/1/2020"),
        version(JOBS, "archived", EARLIER, closed_date="2019-12-31"),
        version(JOBS, "unflagged", EARLIER, is_deleted=None),
        version(JOBS, "ended", EARLIER, DAY),
    )
    job_ids = ["twice", "on_cutoff", "archived", "unflagged", "ended", "TWICE", None]
    placements = [
        version(PLACEMENTS, f"p{n}", EARLIER, job=job, is_deleted="1")
        for n, job in enumerate(job_ids)
    ]
    folder.dump(
        PLACEMENTS, *placements, version(PLACEMENTS, "ended", EARLIER, DAY, job="twice")
    )
    assert_table(
        audits.current_retained_placements(strained, str(folder.path)).drop(
            "company", "status"
        ),
        "placement_row_no long, job_row_no long, placement_id string, job_id string, fee_amount decimal(18,2), "
        "placement_deleted boolean, closed_date date",
        (7, 1, "p0", "twice", None, True, None),
        (7, 2, "p0", "twice", None, True, None),
        (8, 3, "p1", "on_cutoff", None, True, CUTOFF),
    )


def test_placement_scope_filters_by_parent_job_and_keeps_orphans(strained, folder):
    folder.land(
        JOBS,
        make_extract_row(JOBS, "kept", closed_date="2019-12-31"),
        *[make_extract_row(JOBS, "kept", minute=1, closed_date="2020-01-01")] * 2,
        make_extract_row(JOBS, "old", closed_date="12/31/2019"),
        make_extract_row(JOBS, "old", on=1),
        make_extract_row(JOBS, "vague", closed_date="TBD", is_deleted=True),
    )
    job_ids = ["kept", "old", "vague", "unknown", None]
    folder.land(
        PLACEMENTS,
        *[
            make_extract_row(PLACEMENTS, f"p{n}", job=job)
            for n, job in enumerate(job_ids)
        ]
        * 2,
    )
    assert_table(
        audits.source_placements_in_scope(strained, str(folder.path)),
        "placement_id string, job string, is_deleted boolean, has_parent boolean, job_closed_date date",
        ("p0", "kept", False, True, CUTOFF),
        ("p2", "vague", False, True, None),
        ("p3", "unknown", False, False, None),
        ("p4", None, False, False, None),
    )


def test_count_reconciliation_treats_null_company_as_one_group(spark, folder):
    source_rows = [
        make_extract_row(JOBS, "a", company="both"),
        make_extract_row(JOBS, "b"),
        make_extract_row(JOBS, "c", company="source"),
    ]
    folder.land(
        JOBS,
        *source_rows,
        *source_rows,
        make_extract_row(JOBS, "gone", company="both", is_deleted=True),
    )
    warehouse_rows = [
        version(JOBS, "a", EARLIER, company="both"),
        *[version(JOBS, "b", EARLIER)] * 3,
    ]
    folder.dump(
        JOBS,
        *warehouse_rows,
        version(JOBS, "c", EARLIER, company="source", is_deleted=None),
    )
    assert_table(
        audits.reconcile_counts_by_company(spark, str(folder.path)),
        "company string, source_count long, warehouse_count long, status string, larger_side string, gap long",
        ("both", 1, 1, "Equal", None, 0),
        (None, 1, 3, "Un-Equal", "warehouse", 2),
        ("source", 1, 0, "Un-Equal", "source", 1),
    )


def test_key_reconciliation_classifies_each_mismatch(spark, folder):
    folder.land(
        JOBS,
        *(
            make_extract_row(JOBS, key, status="Open")
            for key in ("same", "new", "ended", "twice", "stale")
        ),
    )
    folder.dump(
        JOBS,
        version(JOBS, "same", EARLIER, status="Open", city="", days_open=9.0),
        version(JOBS, "ended", EARLIER, DAY),
        *[version(JOBS, "twice", EARLIER, status="Open")] * 2,
        version(JOBS, "stale", EARLIER, status="open", city="Rome"),
        version(JOBS, "vanished", EARLIER),
        version(JOBS, "long_gone", EARLIER, DAY),
    )
    assert_table(
        audits.reconcile_job_keys(spark, str(folder.path)),
        "job_id string, finding string, open_versions long, differing_columns int",
        ("new", "never_stored", 0, None),
        ("ended", "no_open_version", 0, None),
        ("twice", "several_open", 2, None),
        ("stale", "stale", 1, 2),
        ("vanished", "not_in_source", 1, None),
    )


def test_archives_job_versions_closed_before_cutoff_without_duplicating_placements(
    spark, folder
):
    closed_dates = {"on_cutoff": "2020-01-01", "vague": "TBD", "reopened": None}
    old = version(JOBS, "reopened", day(-60), day(-31), closed_date="12/31/2019")
    folder.dump(
        JOBS,
        old,
        old,
        *(
            version(JOBS, job, EARLIER, closed_date=text)
            for job, text in closed_dates.items()
        ),
    )
    folder.dump(
        PLACEMENTS,
        *(
            version(PLACEMENTS, "p", EARLIER, DAY, job=job)
            for job in [*closed_dates, None]
        ),
    )
    jobs_df = maintenance.archive_jobs(spark, str(folder.path)).select(
        "row_no", "closed_date", "end_date"
    )
    expected_rows = [(row_no, date(2019, 12, 31), "2025-09-27") for row_no in (1, 2)]
    assert_table(
        jobs_df, "row_no long, closed_date date, end_date string", *expected_rows
    )
    assert_same_rows(
        maintenance.archive_placements(spark, str(folder.path)).select("row_no", "job"),
        [(8, "reopened")],
    )


def test_parses_logs_into_run_summaries_and_problem_entries(strained, folder):
    lines = [
        entry("ERROR", 0, "Left from an earlier run"),
        entry("INFO", 1, "Starting Script."),
        entry("WARNING", 2, "Atribute absent"),
        entry("CRITICAL", 3, " Lost"),
        "Traceback",
        "",
        entry("INFO", 4, "Starting Script. again"),
        entry("INFO", 9, "Starting Script."),
        entry("INFO", 8, "Run finished."),
    ]
    log_rows = [("a.log", line_no, line) for line_no, line in enumerate(lines, 1)]
    folder.ship(
        *reversed(log_rows), *log_rows, ("b.txt", 1, entry("ERROR", 0, "No log"))
    )
    assert_table(
        logs.log_run_summary(strained, str(folder.path)),
        "file_path string, first_line_no long, started_at timestamp_ntz, last_entry_at timestamp_ntz, "
        "line_count long, warnings long, errors long, finished boolean",
        ("a.log", 2, at(1), at(4), 6, 1, 1, False),
        ("a.log", 8, at(9), at(8), 2, 0, 0, True),
    )
    assert_table(
        logs.log_problem_entries(strained, str(folder.path)),
        "file_path string, line_no long, level string, logged_at timestamp_ntz, message string, detail string",
        ("a.log", 1, "ERROR", at(0), "Left from an earlier run", None),
        ("a.log", 4, "CRITICAL", at(3), " Lost", "Traceback\n"),
    )


def test_missed_runs_are_grouped_into_date_ranges_through_run_date(spark, folder):
    starts = [
        entry("INFO", 0, "Starting Script.", day(offset))
        for offset in (-9, -9, -8, -5, -1, 3)
    ]
    folder.ship(
        *(("a.log", n, line) for n, line in enumerate(starts, 1)),
        ("b.log", 1, entry("INFO", 0, "Idle")),
    )
    assert_table(
        logs.log_missed_runs(spark, str(folder.path)),
        "file_path string, first_day date, last_day date, days int",
        ("a.log", day(-7), day(-6), 2),
        ("a.log", day(-4), day(-2), 3),
        ("a.log", DAY, DAY, 1),
    )


def test_new_warnings_are_not_merged_into_existing_templates(spark, folder):
    old_lines = [
        entry("WARNING", 0, "Jobs load delayed", day(-2)),
        entry("INFO", 0, "Jobs load finished", day(-2)),
    ]
    old_lines.append(entry("INFO", 0, "Jobs load started", day(-2)))
    new_lines = [
        entry("WARNING", 0, f"Jobs load {word}")
        for word in ("aborted", "refused", "delayed")
    ]
    folder.ship(
        *(
            ("a.log", line_no, line)
            for line_no, line in enumerate(old_lines + new_lines, 1)
        )
    )
    new_templates_df = (
        logs.log_message_templates(spark, str(folder.path))
        .filter("is_new")
        .select("template")
    )
    assert_same_rows(new_templates_df, [("Jobs load aborted",), ("Jobs load refused",)])


def test_fees_by_month_keeps_rows_with_unmatched_lookup_keys(spark, folder):
    lookup_keys = {"company": "c", "fee_tier": "f", "billing_term": "b"}
    folder.dump(
        PLACEMENTS,
        version(
            PLACEMENTS,
            "a",
            day(-60),
            billing_date="2025-01-01",
            fee_amount=999.0,
            **lookup_keys,
        ),
        version(
            PLACEMENTS,
            "a",
            EARLIER,
            billing_date="1/31/2025",
            fee_amount=10.005,
            **lookup_keys,
        ),
        version(
            PLACEMENTS,
            "fell",
            EARLIER,
            billing_date="2025-01-01",
            fee_amount=5.0,
            falloff="true",
            **lookup_keys,
        ),
        version(PLACEMENTS, "orphan", EARLIER, company="x", fee_tier="x"),
        version(PLACEMENTS, "unflagged", EARLIER, is_deleted=None),
    )
    folder.land(COMPANIES, *[make_extract_row(COMPANIES, "c", name="Client")] * 2)
    folder.land(FEE_TIERS, record(FEE_TIERS, "f", feetier_tier="Gold"))
    folder.land(BILLING_TERMS, record(BILLING_TERMS, "b", billing_term_name="Net 30"))
    assert_table(
        reports.placement_fees_by_month(spark, str(folder.path)),
        "month date, company string, feetier_tier string, billing_term_name string, company_name string, "
        "placements long, falloffs long, kept_fees decimal(28,2)",
        (date(2025, 1, 1), "c", "Gold", "Net 30", "Client", 2, 1, Decimal("10.01")),
        (None, "x", None, None, None, 1, 0, Decimal(0)),
    )


def test_funnel_counts_each_submittal_once_at_its_furthest_stage(spark, folder):
    events = [
        ("s1", "ann", "Interview"),
        ("s1", "ann", "Placed"),
        ("s2", "ann", "interview"),
        ("s3", None, "Interview"),
    ]
    records = [
        record(
            SUBMITTALS,
            key,
            job_id="busy",
            candidate=candidate,
            stage=stage,
            created_date=f"2022-03-0{day_no}",
        )
        for day_no, (key, candidate, stage) in enumerate(
            [*events, (None, "bob", "Offer")], 1
        )
    ]
    folder.land(SUBMITTALS, page(records), page(records), page(None))
    folder.land(
        JOBS,
        make_extract_row(JOBS, "busy"),
        make_extract_row(JOBS, "idle", is_deleted=True),
    )
    folder.land(
        PLACEMENTS,
        make_extract_row(PLACEMENTS, "p", job="busy"),
        make_extract_row(PLACEMENTS, "q", job="busy", is_deleted=True),
    )
    assert_table(
        reports.job_submittal_funnel(spark, str(folder.path)),
        "job_id string, submittals long, candidates long, interviewed long, offered long, "
        "first_submittal_date date, placements long",
        ("busy", 3, 1, 2, 1, date(2022, 3, 1), 1),
        ("idle", 0, 0, 0, 0, None, 0),
    )


def test_volume_check_flags_stopped_low_volume_and_empty_feeds(spark, folder):
    folder.land(
        JOBS,
        *[make_extract_row(JOBS, "a")] * 2,
        make_extract_row(JOBS, "late", on=-5, landed=0),
    )
    for day_offset, keys in enumerate(["abc", "a", "abc"]):
        folder.land(
            PLACEMENTS,
            *(make_extract_row(PLACEMENTS, key, on=day_offset) for key in keys),
        )
    folder.land(USERS)
    volumes_df = audits.extract_volume_check(spark, str(folder.path))
    assert_table(
        volumes_df.filter("NOT thin"),
        "entity string, extract_date date, landed_rows long, repeated_rows long, outside_window long, "
        "batch_records long, thin boolean",
        ("jobs", DAY, 3, 1, 1, 1, False),
        ("placements", DAY, 3, 0, 0, 3, False),
        ("placements", day(2), 3, 0, 0, 3, False),
    )
    assert volumes_df.count() == 4 * 3
    assert (
        audits.extract_volume_check(spark, str(folder.path), until=day(4)).count()
        == 4 * 5
    )


def test_update_is_missed_only_if_latest_and_never_landed_in_its_window(spark, folder):
    folder.land(
        JOBS,
        *(
            make_extract_row(JOBS, "late", on=1, landed=landing_offset)
            for landing_offset in (3, 4)
        ),
        *(
            make_extract_row(JOBS, "sent_again", on=1, landed=landing_offset)
            for landing_offset in (1, 2)
        ),
        make_extract_row(JOBS, "overtaken", on=1, landed=2),
        make_extract_row(JOBS, "overtaken", on=2),
        make_extract_row(JOBS, "old", on=-9, landed=0),
        make_extract_row(
            JOBS, "on_the_cut", on=2, lastmodifieddate=window_bounds(day(2))[0]
        ),
        make_extract_row(
            JOBS, "before_the_cut", on=2, lastmodifieddate=window_bounds(day(2))[0] - 1
        ),
    )
    folder.land(PLACEMENTS)
    folder.land(USERS)
    assert_table(
        audits.missed_saves(spark, str(folder.path)),
        "entity string, record_id string, due_on date, landed_on date, days_late int",
        ("jobs", "late", day(1), day(3), 2),
        ("jobs", "before_the_cut", day(1), day(2), 1),
    )


def test_rejected_records_are_listed_per_day_with_their_reason(spark, folder):
    corrected_rows = [
        make_extract_row(JOBS, "mended", open_date="TBD"),
        make_extract_row(JOBS, "mended", minute=1, open_date=" "),
    ]
    folder.land(
        JOBS,
        *[make_extract_row(JOBS, "bad", open_date="2025-02-30")] * 2,
        *corrected_rows,
        make_extract_row(JOBS, "lax", closed_date="TBD"),
    )
    folder.land(
        PLACEMENTS,
        make_extract_row(PLACEMENTS, "ahead"),
        make_extract_row(PLACEMENTS, "ahead", on=1),
    )
    folder.dump(PLACEMENTS, version(PLACEMENTS, "ahead", day(1)))
    folder.land(USERS)
    for entity in (JOBS, USERS):
        folder.dump(entity)
    assert_table(
        loads.rejected_records(spark, str(folder.path)),
        "entity string, record_id string, run_date date, reject_reason string",
        ("jobs", "bad", DAY, "unreadable open_date: 2025-02-30"),
        ("placements", "ahead", DAY, "an open version starts later, on 2025-10-29"),
    )
