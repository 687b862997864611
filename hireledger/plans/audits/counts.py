"""Daily count reconciliation between source and warehouse. Mismatches are recorded and logged but never fail a run."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities import CONTACTS, JOBS, PLACEMENTS, SUBMITTALS
from hireledger.functions.rules import (
    FIRST_CONTACT_YEAR,
    FIRST_SUBMITTAL_DATE,
    is_retained,
)
from hireledger.operators.metrics import build_audit_row, count_where, reconcile_counts
from hireledger.operators.relational import (
    created_since,
    retained,
    exclude_soft_deleted,
    union_batches,
)
from hireledger.operators.versions import open_versions
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNT_AUDIT = "count_audit"
JOB_COUNT_LOG = "job_count_log"

# Maps each audited entity to its warehouse table.
AUDITED = {
    "job": JOBS.name,
    "placement": PLACEMENTS.name,
    "submittal": SUBMITTALS.name,
    "contact": CONTACTS.name,
}


def filter_retained_jobs(jobs: DataFrame) -> DataFrame:
    """Return jobs that are neither soft-deleted nor due for archiving."""
    return retained(exclude_soft_deleted(jobs))


def _count_contacts(contacts: DataFrame) -> DataFrame:
    return count_where(
        exclude_soft_deleted(contacts),
        F.col("created_date_dt") >= date(FIRST_CONTACT_YEAR, 1, 1),
    )


def _union_entity_counts(**counts: DataFrame) -> DataFrame:
    return union_batches(
        *(
            df.selectExpr(f"'{entity}' AS entity", "rows")
            for entity, df in counts.items()
        )
    )


def count_source_rows(source: Landing, run_date: date) -> DataFrame:
    """Count the source ``rows`` per ``entity`` expected in the warehouse, including placements without a job."""
    jobs = source.source(JOBS, "closed_date", "is_deleted", on=run_date)
    placement_counts = (
        exclude_soft_deleted(
            source.source(PLACEMENTS, "job", "is_deleted", on=run_date)
        )
        .groupBy("job")
        .count()
    )
    retained_counts = placement_counts.join(
        jobs, F.col("job") == F.col(JOBS.key), "left"
    ).filter(is_retained())
    submittals = created_since(
        source.submittals("created_date"), "created_date", FIRST_SUBMITTAL_DATE
    )
    return _union_entity_counts(
        job=count_where(filter_retained_jobs(jobs)),
        placement=retained_counts.selectExpr("coalesce(sum(count), 0) AS rows"),
        submittal=count_where(submittals.select("id").distinct()),
        contact=_count_contacts(
            source.source(CONTACTS, "created_date_dt", "is_deleted", on=run_date)
        ),
    )


def count_warehouse_rows(target: Warehouse) -> DataFrame:
    """Count the warehouse ``rows`` per ``entity`` as a report would see them, including duplicate open versions.

    Placement-job pairs are counted by multiplying per-job counts, which avoids a row-level join.
    """
    jobs = filter_retained_jobs(
        open_versions(target.history(JOBS).read("closed_date", "is_deleted"))
    )
    version_counts = jobs.groupBy(F.col(JOBS.key).alias("job")).agg(
        F.count("*").alias("versions")
    )
    placement_counts = (
        open_versions(target.history(PLACEMENTS).read("job")).groupBy("job").count()
    )
    return _union_entity_counts(
        job=count_where(jobs),
        placement=placement_counts.join(version_counts, "job").selectExpr(
            "coalesce(sum(count * versions), 0) AS rows"
        ),
        submittal=count_where(
            target.table(SUBMITTALS.name).read(),
            F.col("created_date") >= FIRST_SUBMITTAL_DATE,
        ),
        contact=_count_contacts(target.table(CONTACTS.name).read()),
    )


def record_count_audit(source: Landing, target: Warehouse, run_date: date) -> None:
    """Append the run date's source and warehouse counts to ``count_audit``, and log a warning per mismatch."""
    reconciled = reconcile_counts(
        count_source_rows(source, run_date), count_warehouse_rows(target), "entity"
    )
    target.table(COUNT_AUDIT).append_daily(
        build_audit_row(reconciled, list(AUDITED), run_date), run_date
    )
    for message in format_mismatches(find_count_mismatches(target, run_date)):
        log.warning("%s", message)


def find_count_mismatches(target: Warehouse, run_date: date) -> DataFrame:
    """Return ``table_name``, ``larger_side`` and ``gap`` for each count mismatch recorded for the run date."""
    audit_table = target.table(COUNT_AUDIT)
    if not audit_table.exists:
        return target.spark.sql(
            "SELECT '' AS table_name, '' AS larger_side, 0L AS gap LIMIT 0"
        )
    diff_exprs = (
        f"'{table}', source_{entity}_count - warehouse_{entity}_count"
        for entity, table in AUDITED.items()
    )
    return (
        audit_table.read()
        .filter(F.col("effective_date") == run_date)
        .selectExpr(
            f"stack({len(AUDITED)}, {', '.join(diff_exprs)}) AS (table_name, ahead)"
        )
        .filter("ahead != 0")
        .selectExpr(
            "table_name",
            "IF(ahead > 0, 'source', 'warehouse') AS larger_side",
            "abs(ahead) AS gap",
        )
    )


def format_mismatches(mismatches: DataFrame) -> list[str]:
    """Format one message per row of ``find_count_mismatches``. At most four rows are collected."""
    return [
        f"counts of {table} disagree, {side} is ahead by {gap}"
        for table, side, gap in mismatches.collect()
    ]


def record_job_count(source: Landing, target: Warehouse, run_date: date) -> None:
    """Append the run date's source and warehouse counts of non-deleted jobs to ``job_count_log``."""
    source_jobs = exclude_soft_deleted(source.source(JOBS, "is_deleted", on=run_date))
    warehouse_jobs = exclude_soft_deleted(
        open_versions(target.history(JOBS).read("is_deleted"))
    )
    counts = [
        _union_entity_counts(job=count_where(jobs))
        for jobs in (source_jobs, warehouse_jobs)
    ]
    audit_row = build_audit_row(
        reconcile_counts(*counts, "entity"), ["job"], run_date, with_status=False
    )
    target.table(JOB_COUNT_LOG).append_daily(audit_row, run_date)


def reconcile_jobs_by(jobs: DataFrame, history: DataFrame, column: str) -> DataFrame:
    """Reconcile job counts grouped by ``column``, to show where a mismatch comes from."""
    counts = [
        filter_retained_jobs(df).groupBy(column).agg(F.count("*").alias("rows"))
        for df in (jobs, open_versions(history))
    ]
    return reconcile_counts(*counts, column)
