"""Jobs that repair a history table in place. Each commits once and is idempotent."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities.spec import EXTRACT_DATE, Entity
from hireledger.operators import mending
from hireledger.operators.conform import REJECT_REASON, unreadable_cells
from hireledger.operators.relational import (
    update_columns,
    semi_join_keys,
    union_batches,
)
from hireledger.operators.skew import salted_join
from hireledger.operators.versions import OPEN_END, is_open, open_versions
from hireledger.session import materialize, observe
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _quarantine_unreadable_cells(entity: Entity, target: Warehouse) -> None:
    """Append stored values that become null when cast to ``<entity>_unreadable_cells``."""
    cells = unreadable_cells(target.table(entity.name).read(), entity)
    target.table(f"{entity.name}_unreadable_cells").append_missing(cells)


def retype_history(entity: Entity, target: Warehouse) -> DataFrame:
    """Migrate history from string dates, string flags and float monetary amounts to a typed schema.

    No rows are dropped or corrected. Unparseable values become null; the originals are quarantined first and returned.
    """
    history = target.history(entity)
    history.replace(
        history.read(), alongside=[lambda: _quarantine_unreadable_cells(entity, target)]
    )
    return target.table(f"{entity.name}_unreadable_cells").read()


def close_vanished(
    entity: Entity, source: Landing, target: Warehouse, run_date: date
) -> int:
    """Close the open versions of records missing from every extract up to the run date and return the count.

    Daily loads cannot detect hard deletes. Versions effective on or after the run date are left open.
    """
    history = target.history(entity)
    extracts = source.extract(entity.only([])).filter(F.col(EXTRACT_DATE) <= run_date)
    source_keys = extracts.selectExpr(
        f"{entity.source_key} AS {entity.key}", "true AS _present"
    ).distinct()
    active = history.read_active()
    is_closable = is_open() & F.expr(
        f"(effective_date >= DATE '{run_date}') IS NOT TRUE"
    )
    candidates = salted_join(
        active.filter(is_closable), source_keys, entity.key, "left", spread_by="row_no"
    )
    versions, observation = observe(
        union_batches(
            candidates, active.filter(~is_closable).withColumn("_present", F.lit(True))
        ),
        closed=F.expr("count_if(_present IS NULL)"),
    )
    end_date = F.expr(f"IF(_present, end_date, date_sub(DATE '{run_date}', 1))")
    history.replace_active(versions.withColumn("end_date", end_date).drop("_present"))
    log.info(
        "%s: closed %d versions of vanished records",
        entity.name,
        observation.get["closed"],
    )
    return observation.get["closed"]


def refresh_untracked(
    entity: Entity, source: Landing, target: Warehouse, run_date: date
) -> DataFrame:
    """Update current versions' untracked columns from the source. These never trigger a new version, so they go stale.

    Returns the ``row_no`` of each refreshed version with a ``was_stale`` flag.
    """
    history = target.history(entity)
    columns = entity.untracked
    active = history.read_active()
    source_snapshot = source.source(entity, *columns, on=run_date)
    updates = materialize(
        mending.lookup_source_values(active, source_snapshot, entity.key, columns)
    )
    # Only open versions can be current, so closed versions from a dump are written unchanged, without a shuffle.
    refreshed = update_columns(
        open_versions(active), updates.drop("was_stale"), "row_no"
    )
    history.replace_active(refreshed, history.stage_unsorted())
    return updates.select("row_no", "was_stale")


def roll_back(entity: Entity, target: Warehouse, rollback_date: date) -> int:
    """Roll back all loads after ``rollback_date`` without a backup and return the number of remaining versions.

    Later versions are deleted, and versions that were valid on that date are reopened.
    """
    history = target.history(entity)
    reopen_condition = (
        f"effective_date IS NOT NULL AND end_date >= DATE '{rollback_date}'"
    )
    versions = (
        history.read()
        .filter(f"effective_date IS NULL OR effective_date <= DATE '{rollback_date}'")
        .withColumn(
            "end_date", F.expr(f"IF({reopen_condition}, DATE '{OPEN_END}', end_date)")
        )
    )
    return history.go_back(versions, rollback_date)


def rebuild_end_dates(
    entity: Entity, target: Warehouse, keep_gaps: bool = False
) -> DataFrame:
    """Recompute end dates so each key's versions are sequential. Typed history that needs no fixes is not rewritten.

    Versions with no effective date, or superseded on the same day, are moved to ``<entity>_dropped`` with a reason.
    Returns the ``row_no`` of each affected version with a ``corrected`` flag, which is false for dropped versions.
    """
    history = target.history(entity)
    versions = history.read()
    fixes = materialize(mending.compute_end_date_fixes(versions, entity.key, keep_gaps))
    if not history.is_migrated or not fixes.isEmpty():
        reason_sql = "IF(effective_date IS NULL, 'no readable effective_date', 'a later row starts on the same day')"
        dropped_versions = semi_join_keys(
            versions, fixes.filter("new_end IS NULL"), "row_no"
        )
        dropped_versions = dropped_versions.withColumn(
            REJECT_REASON, F.expr(reason_sql)
        )
        valid_versions = (
            versions.join(fixes.withColumn("fixed", F.lit(True)), "row_no", "left")
            .filter("fixed IS NULL OR new_end IS NOT NULL")
            .withColumn("end_date", F.coalesce("new_end", "end_date"))
            .drop("new_end", "fixed")
        )
        history.replace(
            valid_versions,
            alongside=[
                lambda: target.table(f"{entity.name}_dropped").append_missing(
                    dropped_versions
                )
            ],
        )
    return fixes.selectExpr("row_no", "new_end IS NOT NULL AS corrected")


def enforce_dates(entity: Entity, target: Warehouse) -> DataFrame:
    """Enforce typed dates and non-overlapping versions per key as part of the nightly run.

    Unlike a full rebuild, this preserves gaps, since a record may really have been absent. Returns one row
    with the counts of retained, corrected and quarantined versions.
    """
    if not target.history(entity).is_migrated:
        _quarantine_unreadable_cells(entity, target)
    fixes = rebuild_end_dates(entity, target, keep_gaps=True)
    version_count = target.table(entity.name).read().count()
    return fixes.selectExpr(
        f"{version_count}L AS versions",
        "count_if(corrected) AS corrected",
        "count_if(NOT corrected) AS set_aside",
    )


def compact_history(entity: Entity, target: Warehouse) -> DataFrame:
    """Merge consecutive versions with identical tracked columns into the earliest one.

    Returns each remaining ``row_no`` with its ``merged_versions`` count.
    """
    history = target.history(entity)
    versions = history.read()
    unchanged_runs = materialize(
        mending.find_unchanged_runs(versions, entity.key, entity.tracked)
    )
    history.replace(
        versions.drop("end_date").join(
            unchanged_runs.select("row_no", "end_date"), "row_no"
        )
    )
    return unchanged_runs.select("row_no", "merged_versions")
