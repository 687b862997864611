"""Archive old jobs with their placements, and purge deleted ones."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from hireledger.entities import JOBS, PLACEMENTS
from hireledger.functions.rules import RETENTION_CUTOFF
from hireledger.operators.relational import archive_before, exclude_keys, semi_join_keys
from hireledger.operators.versions import current_versions
from hireledger.session import materialize
from hireledger.sources.tables import Table
from hireledger.sources.warehouse import History

log = logging.getLogger(__name__)

JOB_ARCHIVE = "jobs_archive"
PLACEMENT_ARCHIVE = "placements_archive"


def archive_closed_jobs(
    jobs: History, archive: Table, cutoff: date = RETENTION_CUTOFF
) -> int:
    """Overwrite the archive with job versions whose ``closed_date`` is before the cutoff and return the row count.

    Each version is evaluated independently, so a reopened job is only partially archived. History is not modified.
    """
    return archive.replace(archive_before(jobs.read(), "closed_date", cutoff))


def archive_children(placements: History, job_archive: Table, archive: Table) -> int:
    """Overwrite the archive with all placement versions of archived jobs and return the row count."""
    archived_job_keys = job_archive.read().selectExpr(f"{JOBS.key} AS job")
    return archive.replace(
        semi_join_keys(placements.read(), archived_job_keys, "job", spread_by="row_no")
    )


def _delete_versions(history: History, keys: DataFrame, join_key: str) -> int:
    if keys.isEmpty():
        return 0
    versions = history.read()
    return versions.count() - history.replace(
        exclude_keys(versions, keys.toDF(join_key), join_key, spread_by="row_no")
    )


def purge_deleted(jobs: History, placements: History) -> dict[str, int]:
    """Delete all versions of soft-deleted jobs and the placement versions that reference them.

    Returns the deleted row count per table. Placements are deleted first because the keys to purge come from
    the job rows, which must still exist to retry a partially failed run.
    """
    current_jobs = current_versions(jobs.read("is_deleted"), JOBS.key)
    deleted_keys = materialize(current_jobs.filter("is_deleted").select(JOBS.key))
    deleted_counts = {
        PLACEMENTS.name: _delete_versions(placements, deleted_keys, "job"),
        JOBS.name: _delete_versions(jobs, deleted_keys, JOBS.key),
    }
    log.info("rows purged: %s", deleted_counts)
    return deleted_counts
