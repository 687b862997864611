"""Entry points for the reports, run against one data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireledger.entities import (
    BILLING_TERMS,
    COMPANIES,
    CONTACTS,
    FEE_TIERS,
    JOBS,
    PLACEMENTS,
    USERS,
)
from hireledger.functions.rules import INVENTORY
from hireledger.operators.relational import filter_by_rules, exclude_soft_deleted
from hireledger.operators.timeline import merge_adjacent_periods, build_timeline
from hireledger.operators.versions import as_of
from hireledger.plans.defaults import (
    FIRST_LOAD,
    LAST_STORED_DAY,
    RUN_DATE,
    get_listing_columns,
    select_listing_columns,
)
from hireledger.plans.reports import changes, inventory, links, placements
from hireledger.sources.landing import Data, open_data
from hireledger.sources.warehouse import trial

YEAR_END = date(2024, 12, 31)
NEXT_RUN_DATE = date(2025, 10, 29)


def open_inventory_daily(
    spark: SparkSession,
    data: Data,
    run_dates: Sequence[date] = (RUN_DATE, NEXT_RUN_DATE, NEXT_RUN_DATE),
) -> DataFrame:
    """Record open inventory for each run date and return the series. Rerunning a date does not duplicate its row."""
    source, target = trial(spark, data)
    for run_date in run_dates:
        inventory.record_open_inventory(source, target, run_date)
    return target.table(inventory.OPEN_INVENTORY).read()


def open_jobs_list(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """List the jobs counted in open inventory on ``run_date``, with their age in days."""
    columns = (
        "name",
        "company_name",
        "status",
        "record_type_name",
        "created_date_ts",
        "open_date",
    )
    jobs = open_data(spark, data).source(JOBS, *columns, on=run_date)
    return filter_by_rules(jobs, INVENTORY).selectExpr(
        "*", f"datediff(DATE '{run_date}', open_date) AS age_days"
    )


def open_inventory_history(
    spark: SparkSession,
    data: Data,
    first_day: date = FIRST_LOAD,
    last_day: date = LAST_STORED_DAY,
) -> DataFrame:
    """Return daily open inventory backfilled from job history, with entry and exit counts."""
    history = open_data(spark, data).history(JOBS, *INVENTORY.columns)
    return inventory.inventory_by_day(history, first_day, last_day)


def open_inventory_by_company(
    spark: SparkSession,
    data: Data,
    first_day: date = FIRST_LOAD,
    last_day: date = LAST_STORED_DAY,
) -> DataFrame:
    """Return each client's month-end open job count, total fees and oldest job age."""
    history = open_data(spark, data).history(
        JOBS, *INVENTORY.columns, "company", "fee_amount", "open_date"
    )
    return inventory.inventory_by_company(history, first_day, last_day)


def jobs_as_of(spark: SparkSession, data: Data, day: date = YEAR_END) -> DataFrame:
    """Return a snapshot of the jobs table as of ``day``."""
    history = open_data(spark, data).history(JOBS, *get_listing_columns(JOBS))
    return select_listing_columns(
        as_of(history, JOBS.key, day), JOBS, numbered=True, extra=["valid_versions"]
    )


def job_snapshot_diff(
    spark: SparkSession,
    data: Data,
    old_day: date = YEAR_END,
    new_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Return the jobs added, removed or changed between two snapshot dates, with the columns that changed."""
    return changes.diff_snapshots(
        open_data(spark, data).history(JOBS), JOBS, old_day, new_day
    ).selectExpr(
        JOBS.key,
        "change_type",
        "old.status AS old_status",
        "new.status AS new_status",
        "changed_columns",
    )


def job_column_churn(spark: SparkSession, data: Data) -> DataFrame:
    """Report which job columns trigger new versions each month, to help decide which are worth tracking."""
    return changes.compute_column_churn(open_data(spark, data).history(JOBS), JOBS)


def job_status_spells(
    spark: SparkSession, data: Data, until: date = LAST_STORED_DAY
) -> DataFrame:
    """Return each job's contiguous periods in one status, to measure time spent open, on hold or closed."""
    periods = build_timeline(
        open_data(spark, data).history(JOBS, "status"), JOBS.key, ["status"], until
    )
    return merge_adjacent_periods(periods, JOBS.key, ["status"]).selectExpr(
        "*",
        "datediff(last_day, first_day) + 1 AS days",
        f"last_day = DATE '{until}' AS ongoing",
    )


def job_owner_timeline(
    spark: SparkSession, data: Data, until: date = LAST_STORED_DAY
) -> DataFrame:
    """Return the timeline of each job's owner and that owner's manager."""
    source = open_data(spark, data)
    users = source.history(USERS, "manager_id", "active")
    return changes.build_owner_timeline(source.history(JOBS, "owner_id"), users, until)


def placements_point_in_time(spark: SparkSession, data: Data) -> DataFrame:
    """Return each placement with its job and recruiter attributes as of the placement's creation date."""
    source = open_data(spark, data)
    return placements.join_point_in_time(
        source.history(PLACEMENTS, "created_date_dt", "job", "recruiter_credit"),
        source.history(JOBS, "status", "owner_id", "fee_amount"),
        source.history(USERS, "title", "manager_id"),
    )


def placement_fees_by_month(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate placements and fees by billing month, client, fee tier and billing term."""
    source = open_data(spark, data)
    columns = (
        "billing_date",
        "company",
        "fee_tier",
        "billing_term",
        "falloff",
        "fee_amount",
        "is_deleted",
    )
    return placements.fees_by_month(
        source.history(PLACEMENTS, *columns),
        source.source(COMPANIES, "name"),
        source.source(FEE_TIERS, "feetier_tier"),
        source.source(BILLING_TERMS, "billing_term_name"),
    )


def recruiter_goal_attainment(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each recruiter's monthly placement points with their goal as of month end."""
    source = open_data(spark, data)
    columns = (
        "recruiter_credit",
        "billing_date",
        "recruiter_points",
        "falloff",
        "is_deleted",
    )
    users = source.history(USERS, "monthly_point_goal")
    return placements.compute_goal_attainment(
        source.history(PLACEMENTS, *columns), users
    )


def job_submittal_funnel(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each job's funnel counts: submittals, interviews, offers and placements."""
    source = open_data(spark, data)
    return placements.build_submittal_funnel(
        source.source(JOBS, JOBS.key, on=run_date),
        source.submittals("job_id", "candidate", "stage", "created_date"),
        source.source(PLACEMENTS, "job", "is_deleted", on=run_date),
    )


def user_reporting_chain(spark: SparkSession, data: Data) -> DataFrame:
    """Find the root of each user's reporting chain at any depth, flagging chains that end in a cycle."""
    return links.resolve_reporting_chains(
        open_data(spark, data).source(USERS, "manager_id")
    )


def team_open_inventory(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up open job counts from each owner through the management hierarchy."""
    source = open_data(spark, data)
    jobs = source.source(JOBS, "owner_id", *INVENTORY.columns, on=run_date)
    return links.roll_up_team_inventory(
        source.source(USERS, "manager_id", on=run_date), jobs
    )


def linked_job_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group requisitions with their follow-on jobs so they can be counted or archived together."""
    return links.group_linked_jobs(open_data(spark, data).source(JOBS, "primary_job"))


def duplicate_contact_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group duplicate contacts by transitive matches on email address or mobile number."""
    contacts = open_data(spark, data).source(
        CONTACTS, "email", "mobile_phone", "is_deleted"
    )
    return links.group_duplicate_contacts(exclude_soft_deleted(contacts))
