"""Queries that run each load from a data directory into a scratch warehouse and return the stored result."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hireledger.entities import CONTACTS, JOBS, PLACEMENTS, USERS, VERSIONED, Entity
from hireledger.functions.rules import FIRST_CONTACT_YEAR
from hireledger.operators import merge
from hireledger.operators.extracts import build_daily_batch, build_daily_batches
from hireledger.operators.relational import exclude_keys
from hireledger.operators.skew import salted_join
from hireledger.operators.versions import open_versions
from hireledger.plans.defaults import (
    RUN_DATE,
    select_listing_columns,
    union_entity_reports,
)
from hireledger.plans.loads import history, nightly, sql_warehouse
from hireledger.session import materialize, run_concurrently, make_scratch_path
from hireledger.sources.exports import export_changes, read_export
from hireledger.sources.landing import Data, open_data
from hireledger.sources.warehouse import trial


def load_jobs_daily(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return job history after the daily SCD2 load, which creates new versions only for changed jobs."""
    source, target = trial(spark, data, JOBS)
    history.load_jobs(source, target, run_date)
    return select_listing_columns(target.table(JOBS.name).read(), JOBS)


def load_placements_daily(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return placement history after the daily load."""
    source, target = trial(spark, data, PLACEMENTS)
    history.load_placements(source, target, run_date)
    return select_listing_columns(target.table(PLACEMENTS.name).read(), PLACEMENTS)


def load_users_daily(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return user history after the daily load, which creates a new version for every user saved in the source."""
    source, target = trial(spark, data, USERS)
    history.load_users(source, target, run_date)
    return select_listing_columns(target.table(USERS.name).read(), USERS)


def resync_placements(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Return placement history after a full resync, which recovers changes from missed daily loads."""
    source, target = trial(spark, data, PLACEMENTS)
    history.scd2_resync(PLACEMENTS, source, target, run_date)
    return select_listing_columns(target.table(PLACEMENTS.name).read(), PLACEMENTS)


def catch_up_placements(spark: SparkSession, data: Data) -> DataFrame:
    """Return placement history after backfilling all pending daily extracts in one job, e.g. after an outage."""
    source, target = trial(spark, data, PLACEMENTS)
    history.catch_up(PLACEMENTS, source, target)
    return select_listing_columns(target.table(PLACEMENTS.name).read(), PLACEMENTS)


def keep_change_trail(spark: SparkSession, data: Data) -> DataFrame:
    """Merge all pending extracts and return the persisted cell-level change log for jobs and placements."""
    entities = (JOBS, PLACEMENTS)
    source, target = trial(spark, data, *entities)
    run_concurrently(
        spark,
        *(partial(history.catch_up, entity, source, target) for entity in entities)
    )
    return union_entity_reports(
        entities, lambda entity: target.changed_cells(entity).read()
    )


def merge_late_job_changes(
    spark: SparkSession, data: Data, start_date: date = RUN_DATE
) -> DataFrame:
    """Return job history with each change dated by its modification time, regardless of arrival time or order."""
    source, target = trial(spark, data, JOBS)
    history.replay_changes(JOBS, source, target, start_date)
    return select_listing_columns(target.table(JOBS.name).read(), JOBS)


def repair_jobs(
    spark: SparkSession,
    data: Data,
    since: date = date(2024, 1, 1),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Re-extract and merge jobs that do not have exactly one open version, and return all their versions."""
    source, target = trial(spark, data, JOBS)
    valid_keys = (
        open_versions(source.history(JOBS, JOBS.key))
        .groupBy(JOBS.key)
        .count()
        .filter("count = 1")
    )
    invalid_keys = exclude_keys(source.source(JOBS, JOBS.key), valid_keys, JOBS.key)
    repaired_keys = history.repair_keys(
        JOBS, source, target, invalid_keys, since, run_date, run_date
    )
    versions = salted_join(
        target.table(JOBS.name).read(),
        repaired_keys,
        JOBS.key,
        "inner",
        spread_by="row_no",
    )
    return select_listing_columns(versions, JOBS, extra=["was_stored"])


def _first_load(
    spark: SparkSession, data: Data, entity: Entity, run_date: date, afresh: bool
) -> DataFrame:
    source, target = trial(spark, data)
    history.first_load(entity, source, target, run_date, replace=afresh)
    return select_listing_columns(target.table(entity.name).read(), entity)


def first_load_jobs(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Initialize and return job history from a full extract, never overwriting existing history."""
    return _first_load(spark, data, JOBS, run_date, afresh=False)


def first_load_placements(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Initialize and return placement history from a full extract, overwriting any existing history."""
    return _first_load(spark, data, PLACEMENTS, run_date, afresh=True)


def first_load_users(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Initialize and return user history from a full extract, overwriting any existing history."""
    return _first_load(spark, data, USERS, run_date, afresh=True)


def nightly_run(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline with a digest of logged warnings only, and return the size of each table."""
    source, target = trial(spark, data, *VERSIONED)
    nightly.require_done(nightly.run_night(source, target, run_date, logs_only=True))
    return nightly.get_table_sizes(target)


def preview_jobs_load(
    spark: SparkSession, data: Data, run_date: date = RUN_DATE
) -> DataFrame:
    """Dry-run the jobs load and return the resulting history as a single lazy plan that writes nothing."""
    source = open_data(spark, data)
    batch = build_daily_batch(source.extract(JOBS), JOBS, run_date)
    return select_listing_columns(
        merge.scd2_merge(
            source.history(JOBS), batch, JOBS.key, run_date, JOBS.untracked
        ),
        JOBS,
    )


def rejected_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return all landed records the history loads would reject, with reasons, so they can be fixed before loading."""
    source = open_data(spark, data)

    def find_rejects(entity: Entity) -> DataFrame:
        strict_entity = entity.only(
            field.name for field in entity.fields if field.strict
        )
        batches = build_daily_batches(source.extract(strict_entity), strict_entity)
        stored = source.history(entity, *strict_entity.columns)
        rejected = merge.get_rejected_rows(
            merge.classify_changes(batches, stored, entity.key, compare=False)
        )
        return rejected.selectExpr(
            entity.key, "effective_date AS run_date", "reject_reason"
        )

    return union_entity_reports(VERSIONED, find_rejects)
