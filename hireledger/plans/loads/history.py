"""SCD2 loads for the versioned entities: jobs, placements and users."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities import JOBS, PLACEMENTS, USERS
from hireledger.entities.spec import CREATED, EXTRACT_DATE, MODIFIED, Entity
from hireledger.functions.instants import CUTOFF_HOUR, epoch_ms, run_date_of
from hireledger.operators import extracts, merge
from hireledger.operators.conform import conform_checked
from hireledger.operators.relational import changed_between, semi_join_keys
from hireledger.plans.loads.merging import Merged, merge_batch, warn_of_skipped_days
from hireledger.session import materialize
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse


def _count_rows_by_extract_date(
    extract: DataFrame, first_day: date | None, last_day: date | None
) -> dict[date, int]:
    """Return the row count per extract date within an inclusive date range, sorted by date."""
    extract_dates = extract.select(F.col(EXTRACT_DATE).alias("day"))
    in_range = extract_dates.filter(
        f"day BETWEEN DATE '{first_day or date.min}' AND DATE '{last_day or date.max}'"
    )
    return dict(sorted(in_range.groupBy("day").count().collect()))


def load_daily(
    entity: Entity, source: Landing, target: Warehouse, run_date: date
) -> Merged:
    """Merge the records created or modified in the run date's window, and warn about any skipped days."""
    last_loaded = target.history(entity).loaded_through
    if last_loaded and last_loaded > run_date:
        return catch_up(entity, source, target, run_date, run_date)
    extract = source.extract(entity)
    landed_counts = _count_rows_by_extract_date(
        extract, run_date if last_loaded else None, run_date
    )
    warn_of_skipped_days(entity, landed_counts.keys() - {run_date})
    # Mark the run date as loaded only if its extract has landed; otherwise it stays pending.
    loaded_counts = {
        day: row_count for day, row_count in landed_counts.items() if day == run_date
    }
    batch = extracts.build_daily_batch(extract, entity, run_date)
    return merge_batch(batch, entity, target, run_date=run_date, loaded=loaded_counts)


def scd2_version_all(
    entity: Entity, source: Landing, target: Warehouse, run_date: date
) -> Merged:
    """Run ``load_daily`` without change detection, so every record in the batch gets a new version."""
    return load_daily(replace(entity, compared=False), source, target, run_date)


def load_jobs(source: Landing, target: Warehouse, run_date: date) -> Merged:
    """Version and export the jobs whose tracked columns changed on the run date."""
    return load_daily(JOBS, source, target, run_date)


def load_placements(source: Landing, target: Warehouse, run_date: date) -> Merged:
    """Version and export the placements whose tracked columns changed on the run date."""
    return load_daily(PLACEMENTS, source, target, run_date)


def load_users(source: Landing, target: Warehouse, run_date: date) -> Merged:
    """Version every user created or modified in the run date's window."""
    return scd2_version_all(USERS, source, target, run_date)


def scd2_resync(
    entity: Entity, source: Landing, target: Warehouse, run_date: date
) -> Merged:
    """Merge a full source snapshot to recover changes missed in skipped windows."""
    batch = extracts.build_snapshot_batch(source.extract(entity), entity, run_date)
    return merge_batch(batch, entity, target, run_date=run_date)


def catch_up(
    entity: Entity,
    source: Landing,
    target: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Merged:
    """Backfill all landed daily batches in a date range with a single pass over history.

    Without ``first_day``, this covers every day that was never loaded (including days skipped by later loads) and
    every day that has received more rows since it was loaded. Each change takes effect on its original date.
    """
    extract = source.extract(entity)
    history = target.history(entity)
    extract_date = F.col(EXTRACT_DATE)
    pending_days, loaded_days = (
        _count_rows_by_extract_date(extract, first_day or history.first_load, last_day),
        history.loaded_days,
    )
    if not first_day:
        pending_days = {
            day: count
            for day, count in pending_days.items()
            if loaded_days.get(day, 0) not in (count, None)
        }
    in_window = extract.filter(extracts.is_in_extract_window())
    rows = in_window.filter(extract_date.isin(list(pending_days)))
    if later_days := [
        day
        for day in loaded_days
        if pending_days and day > min(pending_days) and day not in pending_days
    ]:
        rows = extracts.union_rows_to_replay(
            rows, in_window.filter(extract_date.isin(later_days)), entity
        )
    return merge_batch(
        extracts.build_batches_by_day(rows, entity, extract_date),
        entity,
        target,
        loaded=pending_days,
    )


def replay_changes(
    entity: Entity, source: Landing, target: Warehouse, first_day: date
) -> Merged:
    """Merge every landed row on the run date it was modified, so history includes late and out-of-order rows.

    Updates before ``first_day`` take effect on ``first_day``, because earlier history is not rewritten.
    """
    effective_date = F.greatest(run_date_of(MODIFIED), F.lit(first_day))
    return merge_batch(
        extracts.build_batches_by_day(source.extract(entity), entity, effective_date),
        entity,
        target,
    )


def repair_keys(
    entity: Entity,
    source: Landing,
    target: Warehouse,
    keys: DataFrame | list[str],
    start: date,
    end: date,
    run_date: date,
) -> DataFrame:
    """Re-merge the records for ``keys`` that were created or modified between the ``start`` and ``end`` cutoffs.

    Returns the repaired keys, with a ``was_stored`` flag indicating whether each already existed in the target.
    """
    if isinstance(keys, list):
        keys = source.spark.createDataFrame(
            [(key,) for key in keys], f"{entity.key} string"
        )
    latest = extracts.get_latest_records(source.extract(entity), entity, on=run_date)
    in_range = changed_between(
        latest,
        [CREATED, MODIFIED],
        epoch_ms(start, CUTOFF_HOUR),
        epoch_ms(end, CUTOFF_HOUR),
    )
    batch = materialize(
        semi_join_keys(conform_checked(in_range, entity), keys, entity.key)
    )
    existing_keys = (
        target.table(entity.name)
        .read()
        .selectExpr(entity.key, "true AS was_stored")
        .distinct()
    )
    merge_result = merge_batch(batch, entity, target, run_date=run_date)
    return (
        merge_result.added.select(entity.key)
        .join(existing_keys, entity.key, "left")
        .fillna({"was_stored": False})
    )


def first_load(
    entity: Entity,
    source: Landing,
    target: Warehouse,
    run_date: date,
    replace: bool = False,
) -> int:
    """Initialize history from a full source snapshot, with one open version per record, and return the row count.

    If history already exists and ``replace`` is false, raises ``TableExistsError`` without writing anything.
    """
    history = target.history(entity)
    if not replace:
        history.table.require_absent()
    accepted, rejected = extracts.split_snapshot(
        source.extract(entity), entity, run_date
    )
    return history.start(
        merge.assign_row_numbers(merge.scd2_init(accepted, run_date)),
        run_date,
        alongside=[lambda: target.reject(entity, merge.scd2_init(rejected, run_date))],
    )
