"""Audit queries that run against a single data directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireledger.entities import (
    COMPANIES,
    CONTACTS,
    ENTITIES,
    JOBS,
    PLACEMENTS,
    SUBMITTALS,
    VERSIONED,
)
from hireledger.functions.rules import is_retained
from hireledger.operators.diff import column_diff
from hireledger.operators.extracts import build_daily_batch, deduplicate_submittals
from hireledger.operators.relational import (
    filter_by_parent,
    semi_join_keys,
    union_batches,
)
from hireledger.operators.versions import current_versions, join_current
from hireledger.plans.audits import counts, extracts, history
from hireledger.plans.defaults import RUN_DATE, union_entity_reports
from hireledger.session import materialize, run_concurrently
from hireledger.sources.landing import Data, open_data
from hireledger.sources.warehouse import trial


def job_count_log(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Record the run date's source and warehouse counts of non-deleted jobs, and return the updated log."""
    source, target = trial(spark, data, JOBS)
    counts.record_job_count(source, target, run_date)
    return target.table(counts.JOB_COUNT_LOG).read()


def reconcile_counts_by_company(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare source and warehouse job counts per company, reporting which is larger and by how much."""
    source = open_data(spark, data)
    columns = ("company", "closed_date", "is_deleted")
    jobs = source.source(JOBS, *columns, on=run_date)
    return counts.reconcile_jobs_by(jobs, source.history(JOBS, *columns), "company")


def reconcile_job_keys(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the jobs that differ between source and warehouse, with the type of mismatch."""
    source = open_data(spark, data)
    return history.reconcile_keys(
        source.source(JOBS, on=run_date), source.history(JOBS), JOBS
    )


def job_column_diff(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a column-level audit trail of the run date's job changes, with old and new values."""
    source = open_data(spark, data)
    batch = materialize(build_daily_batch(source.extract(JOBS), JOBS, run_date))
    current = current_versions(
        semi_join_keys(source.history(JOBS), batch, JOBS.key), JOBS.key
    )
    return column_diff(batch, current, JOBS.key, JOBS.untracked)


def placement_column_diff(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the column-level differences between current stored placements and the full source snapshot."""
    source = open_data(spark, data)
    key = PLACEMENTS.key
    current = current_versions(source.history(PLACEMENTS), key)
    return column_diff(
        source.source(PLACEMENTS, on=run_date), current, key, PLACEMENTS.untracked
    )


def current_retained_placements(spark: SparkSession, data: Data) -> DataFrame:
    """Return the rows behind the audit's warehouse placement count: current placements of current, retained jobs."""
    source = open_data(spark, data)
    jobs = counts.filter_retained_jobs(
        source.history(JOBS, "company", "status", "closed_date", "is_deleted")
    )
    placements = source.history(PLACEMENTS, "job", "fee_amount", "is_deleted")
    return join_current(
        placements, jobs.drop("is_deleted"), "job", JOBS.key
    ).selectExpr(
        "row_no AS placement_row_no",
        "parent_row_no AS job_row_no",
        "placement_id",
        "job_id",
        "fee_amount",
        "is_deleted AS placement_deleted",
        "company",
        "status",
        "closed_date",
    )


def source_placements_in_scope(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source placements that belong to a retained job or have no job."""
    source = open_data(spark, data)
    placements = source.source(PLACEMENTS, "job", "is_deleted", on=run_date)
    jobs = source.source(JOBS, "closed_date", on=run_date)
    in_scope = filter_by_parent(
        placements, jobs, "job", JOBS.key, is_retained(), spread_by=PLACEMENTS.key
    )
    return in_scope.selectExpr(
        "placement_id",
        "job",
        "is_deleted",
        "has_parent",
        "closed_date AS job_closed_date",
    )


def history_integrity_check(spark: SparkSession, data: Data) -> DataFrame:
    """Return the jobs, placements and users with invalid SCD2 history, with a count per violation type."""
    source = open_data(spark, data)
    return union_entity_reports(
        VERSIONED,
        lambda entity: history.find_integrity_violations(
            source.history(entity, entity.key), entity.key
        ),
    )


def stored_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Count the null, blank, unparseable and valid values in each column of the three history dumps."""
    source = open_data(spark, data)
    profiles = [
        history.profile_columns(source.dump(entity), entity).selectExpr(
            f"'wh_{entity.name}' AS table_name", "*"
        )
        for entity in VERSIONED
    ]
    return union_batches(*profiles)


def orphan_references(spark: SparkSession, data: Data) -> DataFrame:
    """Count the orphaned rows for each foreign key between the extracted entities."""
    source = open_data(spark, data)
    entities = {entity.name: entity for entity in ENTITIES}
    children = {
        name: (
            deduplicate_submittals(source.extract(SUBMITTALS))
            if name == SUBMITTALS.name
            else source.source(entities[name], *foreign_keys)
        )
        for name, foreign_keys in extracts.FOREIGN_KEYS.items()
    }
    parents = sorted(
        {
            parent
            for foreign_keys in extracts.FOREIGN_KEYS.values()
            for parent in foreign_keys.values()
        }
    )
    return extracts.count_orphans(
        children,
        {name: source.extract(entities[name]).select("id") for name in parents},
    )


def response_completeness(spark: SparkSession, data: Data) -> DataFrame:
    """Check whether every page of each submittal response was received."""
    return extracts.check_responses(open_data(spark, data).extract(SUBMITTALS))


def change_window_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the jobs created or modified in each daily window, and those timestamped exactly at the cutoff."""
    return extracts.count_by_window(open_data(spark, data).extract(JOBS), JOBS)


def extract_volume_check(
    spark: SparkSession, data: Data, until: date | None = None
) -> DataFrame:
    """Report the volume of each daily extract, flagging missing and unusually low-volume days.

    All entities share one calendar, from the earliest extract of any entity to ``until`` (default: the latest).
    """
    source = open_data(spark, data)
    entities = (*VERSIONED, CONTACTS)
    extract_dfs = {entity: source.extract_or_nothing(entity) for entity in entities}
    expected_days = extracts.get_expected_days(list(extract_dfs.values()), until)
    return union_entity_reports(
        entities,
        lambda entity: extracts.compute_daily_volumes(
            extract_dfs[entity], entity, expected_days
        ),
    )


def missed_saves(
    spark: SparkSession, data: Data, full_extract: date = RUN_DATE
) -> DataFrame:
    """Find jobs, placements and users that need a repair or resync because their latest update missed its window."""
    source = open_data(spark, data)
    return union_entity_reports(
        VERSIONED,
        lambda entity: extracts.find_missed_updates(
            source.extract(entity), entity, full_extract
        ),
    )
