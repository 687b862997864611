"""Orchestrate the nightly run: eight loads, the inventory count, the count audit and the alert."""

import logging
import threading
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities import ENTITIES, VERSIONED
from hireledger.errors import WarehouseError
from hireledger.functions.rules import OWN_NAME
from hireledger.operators.relational import union_batches
from hireledger.operators.versions import is_open
from hireledger.plans.audits.counts import (
    AUDITED,
    COUNT_AUDIT,
    find_count_mismatches,
    format_mismatches,
    record_count_audit,
)
from hireledger.plans.loads import history, snapshots
from hireledger.plans.logs.digest import (
    WARNING_DIGEST,
    read_logged_warnings,
    store_alert,
    store_digest,
)
from hireledger.plans.reports.inventory import OPEN_INVENTORY, record_open_inventory
from hireledger.session import Action, materialize, run_concurrently
from hireledger.sources.commits import CommitLog
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DONE = "done"


def loads(source: Landing, target: Warehouse, run_date: date) -> dict[str, Action]:
    """Return the eight nightly load jobs, keyed by target table."""
    return {
        "jobs": partial(history.load_jobs, source, target, run_date),
        "placements": partial(history.load_placements, source, target, run_date),
        "users": partial(history.load_users, source, target, run_date),
        "contacts": partial(snapshots.load_contacts, source, target),
        "companies": partial(snapshots.load_companies, source, target),
        "submittals": partial(snapshots.load_submittals, source, target),
        "fee_tiers": partial(snapshots.load_fee_tiers, source, target),
        "billing_terms": partial(snapshots.load_billing_terms, source, target),
    }


def audit_and_alert(
    source: Landing, target: Warehouse, log_path: str, run_date: date
) -> None:
    """Record a day's count audit, then store its mismatches and the day's logged warnings in ``alerts``."""
    _, warnings = run_concurrently(
        target.spark,
        lambda: record_count_audit(source, target, run_date),
        lambda: read_logged_warnings(target, log_path, run_date),
    )
    store_alert(warnings, find_count_mismatches(target, run_date), target, run_date)


def run_night(
    source: Landing,
    target: Warehouse,
    run_date: date,
    log_path: str | None = None,
    own_name: str = OWN_NAME,
    logs_only: bool = False,
) -> dict[str, str]:
    """Run all nightly jobs and return the status of each: ``done``, ``failed: ...`` or ``waiting: ...``.

    The loads are independent, so they run concurrently and one failure does not stop the others. The audit
    runs only after the loads it counts have succeeded. Statuses are persisted under ``runs/<run date>``, and a
    rerun skips completed jobs. A job interrupted after committing but before its status was saved is run
    again, which is safe because jobs are idempotent.

    Unless ``logs_only`` is set, the digest also lists count mismatches and unfinished jobs, so a run with
    either is never reported as healthy.
    """
    source = replace(source, until=run_date)
    run_log = CommitLog(target.spark, f"{target.root}/runs/{run_date}")
    statuses = dict(run_log.latest or {})
    status_lock = threading.Lock()

    def run_job(
        name: str, job: Callable[[], object], depends_on: tuple[str, ...] = ()
    ) -> None:
        if statuses.get(name) == DONE:
            return
        if unfinished := [
            dependency for dependency in depends_on if statuses.get(dependency) != DONE
        ]:
            status = f"waiting: {', '.join(unfinished)}"
        else:
            try:
                job()
                status = DONE
            except Exception as error:
                log.exception("%s failed for %s", name, run_date)
                status = f"failed: {error}"
        with status_lock:
            statuses[name] = status
            run_log.publish(dict(statuses))

    def store_digest_and_alert() -> None:
        warnings = materialize(
            read_logged_warnings(target, log_path or source.log_path, run_date)
        )
        mismatches = find_count_mismatches(target, run_date)
        job_issues = [
            f"{job} {status.splitlines()[0]}"
            for job, status in statuses.items()
            if status != DONE
        ]
        run_concurrently(
            target.spark,
            lambda: store_digest(
                warnings,
                target,
                run_date,
                [] if logs_only else job_issues + format_mismatches(mismatches),
            ),
            lambda: store_alert(warnings, mismatches, target, run_date),
        )

    if set(statuses.values()) != {DONE}:
        statuses.pop(WARNING_DIGEST, None)
    inventory_job = partial(record_open_inventory, source, target, run_date, own_name)
    independent_jobs = loads(source, target, run_date) | {OPEN_INVENTORY: inventory_job}
    run_concurrently(
        target.spark,
        *(partial(run_job, name, job) for name, job in independent_jobs.items()),
    )
    run_job(
        COUNT_AUDIT,
        lambda: record_count_audit(source, target, run_date),
        depends_on=tuple(AUDITED.values()),
    )
    run_job(WARNING_DIGEST, store_digest_and_alert)
    return statuses


def require_done(statuses: dict[str, str]) -> None:
    """Raise ``WarehouseError`` unless every nightly job completed successfully."""
    if unfinished := {
        job: status for job, status in statuses.items() if status != DONE
    }:
        raise WarehouseError(f"the night is unfinished: {unfinished}")


def get_table_sizes(target: Warehouse) -> DataFrame:
    """Return the row count of each table written by the nightly run, plus open version counts for SCD2 tables."""
    versioned_tables = [entity.name for entity in VERSIONED]

    def count_rows(name: str) -> DataFrame:
        open_count = (
            F.count_if(is_open())
            if name in versioned_tables
            else F.lit(None).cast("bigint")
        )
        counts = target.table(name).read().agg(F.lit(name), F.count("*"), open_count)
        return counts.toDF("table_name", "row_count", "open_versions")

    entity_tables = [entity.name for entity in ENTITIES]
    return union_batches(
        *map(count_rows, [*entity_tables, OPEN_INVENTORY, COUNT_AUDIT, WARNING_DIGEST])
    )
