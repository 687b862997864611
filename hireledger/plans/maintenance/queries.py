"""Queries that run each maintenance job on a scratch copy of a data directory's history and return the result."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.entities import JOBS, PLACEMENTS, USERS, VERSIONED
from hireledger.functions.rules import RETENTION_CUTOFF
from hireledger.operators.relational import union_batches
from hireledger.operators.versions import open_versions
from hireledger.plans.audits.history import fingerprint_table
from hireledger.plans.defaults import (
    END_DATE_TEXT,
    RUN_DATE,
    select_listing_columns,
    union_entity_reports,
)
from hireledger.plans.maintenance import retention, upkeep
from hireledger.session import run_concurrently, make_scratch_path
from hireledger.sources.backups import backup_tables, read_backup
from hireledger.sources.landing import Data, Landing
from hireledger.sources.warehouse import Warehouse, trial


def archive_jobs(
    spark: SparkSession, data: Data, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Archive job versions whose ``closed_date`` is before the cutoff and return the archive."""
    _, target = trial(spark, data, JOBS)
    archive = target.table(retention.JOB_ARCHIVE)
    retention.archive_closed_jobs(target.history(JOBS), archive, cutoff)
    return select_listing_columns(archive.read(), JOBS, numbered=True)


def archive_placements(
    spark: SparkSession, data: Data, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Archive the placement versions that belong to archived jobs and return the archive."""
    _, target = trial(spark, data, JOBS, PLACEMENTS)
    job_archive = target.table(retention.JOB_ARCHIVE)
    archive = target.table(retention.PLACEMENT_ARCHIVE)
    retention.archive_closed_jobs(target.history(JOBS), job_archive, cutoff)
    retention.archive_children(target.history(PLACEMENTS), job_archive, archive)
    return select_listing_columns(archive.read(), PLACEMENTS, numbered=True)


def backup_history_tables(
    spark: SparkSession, data: Data, backup_date: date = RUN_DATE
) -> DataFrame:
    """Back up the three history tables and return a fingerprint of each backup to verify against the original."""
    _, target = trial(spark, data, *VERSIONED)
    backup_root = make_scratch_path(spark, "backups")
    entities = {f"wh_{entity.name}": entity for entity in VERSIONED}
    backup_tables(
        spark,
        {name: target.table(entity.name) for name, entity in entities.items()},
        backup_root,
        backup_date,
    )
    fingerprints = [
        fingerprint_table(
            read_backup(spark, backup_root, backup_date, name), entity.key
        ).selectExpr(f"'{name}' AS table_name", f"DATE '{backup_date}' AS stamp", "*")
        for name, entity in entities.items()
    ]
    return union_batches(*fingerprints)


def retype_job_history(spark: SparkSession, data: Data) -> DataFrame:
    """Migrate job history to a typed schema and return it with the number of unparseable values per row."""
    _, target = trial(spark, data, JOBS)
    unparseable_counts = upkeep.retype_history(JOBS, target).groupBy("row_no").count()
    versions = target.table(JOBS.name).read().join(unparseable_counts, "row_no", "left")
    return select_listing_columns(
        versions,
        JOBS,
        numbered=True,
        extra=["CAST(coalesce(count, 0) AS INT) AS unreadable_cells"],
    )


def _compare_job_validity(
    source: Landing, target: Warehouse, flag_col: str
) -> DataFrame:
    """Return each stored job version's validity period, flagging end dates that differ from the history dump."""
    original_end_dates = source.history(JOBS, JOBS.key).selectExpr(
        "row_no", "end_date AS old_end"
    )
    return (
        target.table(JOBS.name)
        .read()
        .join(original_end_dates, "row_no")
        .withColumn(flag_col, F.expr("NOT end_date <=> old_end"))
        .selectExpr("row_no", JOBS.key, "effective_date", END_DATE_TEXT, flag_col)
    )


def close_vanished_jobs(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return job versions after closing those of hard-deleted jobs, which are flagged as ``closed_now``."""
    source, target = trial(spark, data, JOBS)
    upkeep.close_vanished(JOBS, source, target, run_date)
    return _compare_job_validity(source, target, "closed_now")


def roll_back_job_history(
    spark: SparkSession, data: Data, rollback_date: date = date(2025, 6, 30)
) -> DataFrame:
    """Roll back all loads after ``rollback_date`` and return the remaining job versions with a ``reopened`` flag."""
    source, target = trial(spark, data, JOBS)
    upkeep.roll_back(JOBS, target, rollback_date)
    return _compare_job_validity(source, target, "reopened")


def purge_deleted_jobs(spark: SparkSession, data: Data) -> DataFrame:
    """Purge soft-deleted jobs and return the remaining job and placement versions."""
    _, target = trial(spark, data, JOBS, PLACEMENTS)
    retention.purge_deleted(target.history(JOBS), target.history(PLACEMENTS))
    remaining = [
        target.history(entity)
        .read(job_key)
        .selectExpr(
            f"'{entity.name}' AS entity",
            "row_no",
            f"{entity.key} AS record_id",
            f"{job_key} AS job_id",
        )
        for entity, job_key in ((JOBS, JOBS.key), (PLACEMENTS, "job"))
    ]
    return union_batches(*remaining)


def rebuild_placement_end_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Return placement versions with end dates rebuilt from the next effective date, and a ``corrected`` flag."""
    _, target = trial(spark, data, PLACEMENTS)
    fixes = upkeep.rebuild_end_dates(PLACEMENTS, target)
    versions = (
        target.table(PLACEMENTS.name)
        .read()
        .join(fixes, "row_no", "left")
        .fillna(False, "corrected")
    )
    return versions.selectExpr(
        "row_no", PLACEMENTS.key, "effective_date", END_DATE_TEXT, "corrected"
    )


def enforce_stored_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Enforce typed dates and non-overlapping versions in the three history tables, and summarize the fixes."""
    _, target = trial(spark, data, *VERSIONED)
    summaries = run_concurrently(
        spark, *(partial(upkeep.enforce_dates, entity, target) for entity in VERSIONED)
    )
    return union_entity_reports(VERSIONED, dict(zip(VERSIONED, summaries)).get)


def compact_user_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return user history after merging consecutive unchanged versions."""
    _, target = trial(spark, data, USERS)
    merge_counts = upkeep.compact_history(USERS, target)
    versions = target.table(USERS.name).read().join(merge_counts, "row_no")
    return select_listing_columns(
        versions, USERS, numbered=True, extra=["merged_versions"]
    )


def refresh_untracked_job_columns(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return current job versions with refreshed days-open and last-modified values, and a ``was_stale`` flag."""
    source, target = trial(spark, data, JOBS)
    refreshed = upkeep.refresh_untracked(JOBS, source, target, run_date)
    versions = open_versions(target.table(JOBS.name).read()).join(refreshed, "row_no")
    return versions.select(
        JOBS.key, "row_no", "effective_date", "status", *JOBS.untracked, "was_stale"
    )
