"""Incrementally load history, contacts and submittals from their landing directories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities import SUBMITTALS
from hireledger.entities.spec import DELIVERED, EXTRACT_DATE, MODIFIED, Entity
from hireledger.functions.instants import earliest_instant
from hireledger.functions.rules import FIRST_SUBMITTAL_DATE
from hireledger.functions.values import to_struct
from hireledger.operators import extracts
from hireledger.operators.conform import conform
from hireledger.operators.relational import semi_join_keys, get_latest_rows
from hireledger.plans.loads.merging import merge_batch
from hireledger.session import materialize, materialize_with_days, run_concurrently
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming.drain import run_available_batches

# Ordering columns stored alongside each upserted row's typed columns: modification timestamp and landing date.
UPDATE_ORDER = ("saved_at_ms", "landed_on")


def _get_latest_per_extract(df: DataFrame, entity: Entity) -> DataFrame:
    return get_latest_rows(df, [entity.source_key, EXTRACT_DATE], [MODIFIED, DELIVERED])


def _get_pending_rows(
    incoming_df: DataFrame, merged_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return rows that have become the latest for their key and extract date, plus later rows for those keys."""
    previous_df, current_df = (
        _get_latest_per_extract(df, entity).drop(DELIVERED)
        for df in (merged_df, merged_df.unionByName(incoming_df))
    )
    return extracts.union_rows_to_replay(
        materialize(current_df.subtract(previous_df)), current_df, entity
    )


def incremental_load(
    stream: DataFrame,
    entity: Entity,
    target: Warehouse,
    full_extract: date | None = None,
) -> None:
    """Merge landed extracts into history, handling out-of-order, duplicate, partial and multi-day deliveries.

    ``stream`` must come from a ``Landing``. Merged rows are journaled by day in ``<entity>_merged_rows``, which makes
    redelivery idempotent. If a record's latest row for a day changes, the record is replayed from that day onward.
    The journal is published after history, so a failure in between repeats the merge without losing data. Rows outside
    their extract window go to ``<entity>_late_rows``, except those from ``full_extract``, which are old but not late.
    """
    extract_date = F.col(EXTRACT_DATE)
    in_window = extracts.is_in_extract_window()

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        # Materialize the micro-batch, or each use would re-read its files with all their columns.
        batch_df, days = materialize_with_days(batch_df, EXTRACT_DATE)
        if not days:
            return
        journal = warehouse.table(f"{entity.name}_merged_rows")
        loaded_days = warehouse.history(entity).loaded_days
        incoming_df, new_days = batch_df.filter(in_window), [
            str(day) for day in days if day not in loaded_days
        ]
        if rolled_back_days := journal.parts.keys() & new_days:
            incoming_df = incoming_df.unionByName(journal.read_parts(rolled_back_days))
        pending_df = incoming_df = _get_latest_per_extract(incoming_df, entity)
        if replay_days := journal.parts.keys() & {
            str(day) for day in loaded_days if day >= days[0]
        }:
            pending_df = _get_pending_rows(
                incoming_df, journal.read_parts(replay_days), entity
            )

        def merge_unless_redelivered() -> None:
            if new_days or not pending_df.isEmpty():
                merge_batch(
                    extracts.build_batches_by_day(pending_df, entity, extract_date),
                    entity,
                    warehouse,
                    loaded=dict.fromkeys(days),
                )

        late_df = batch_df.filter(~in_window).drop(DELIVERED).distinct()
        _, staged, _ = run_concurrently(
            warehouse.spark,
            merge_unless_redelivered,
            lambda: journal.stage(incoming_df, extract_date),
            lambda: warehouse.table(f"{entity.name}_late_rows").append_missing(late_df),
        )
        journal.publish(
            incoming_df.schema, staged, keep=journal.parts.keys() - rolled_back_days
        )

    run_available_batches(
        stream.filter(in_window | ~extract_date.eqNullSafe(full_extract)),
        target,
        f"{entity.name}_history",
        process_batch,
    )


def _with_update_order(stored: DataFrame) -> DataFrame:
    """Backfill the ordering columns for batch-loaded rows, using the earliest instant matching their local time."""
    if set(UPDATE_ORDER) <= set(stored.columns):
        return stored
    saved_at = earliest_instant("last_modified_date_ts")
    return stored.withColumns(
        dict(zip(UPDATE_ORDER, [saved_at, F.lit(None).cast("date")]))
    )


def stream_upserts(stream: DataFrame, entity: Entity, target: Warehouse) -> None:
    """Upsert the latest row for each key. Out-of-order updates never overwrite newer rows."""

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        updates_df = conform(
            extracts.get_latest_records(batch_df, entity),
            entity,
            **dict(zip(UPDATE_ORDER, extracts.RECENCY_COLUMNS)),
        )
        warehouse.table(entity.name).upsert(
            materialize(updates_df), entity.key, UPDATE_ORDER, _with_update_order
        )

    run_available_batches(stream, target, f"{entity.name}_upserts", process_batch)


def stream_submittals(
    pages: DataFrame, target: Warehouse, since: date = FIRST_SUBMITTAL_DATE
) -> None:
    """Append new submittal records, dropping duplicates no matter how late they arrive.

    The table is partitioned by creation month. Duplicates share a month and id, so each batch reads only the
    partitions for its months and compares full records only for matching ids.
    """
    month_expr = "trunc(created_date, 'month')"

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        table = warehouse.table(SUBMITTALS.name)
        records_df, months = materialize_with_days(
            extracts.deduplicate_submittals(batch_df, since), month_expr
        )
        if table.exists:
            # A full reload writes all its records to a single partition named "rows".
            existing_df = semi_join_keys(
                table.read_parts(["rows", *map(str, months)]),
                records_df,
                SUBMITTALS.key,
            )
            record_struct = to_struct(SUBMITTALS.columns)
            records_df = records_df.join(
                existing_df.select(record_struct.alias("stored")),
                record_struct == F.col("stored"),
                "left_anti",
            )
        rebalanced_df = (
            records_df.withColumn("month", F.expr(month_expr))
            .hint("rebalance", "month")
            .drop("month")
        )
        table.replace(rebalanced_df, F.expr(month_expr), keep=table.parts)

    run_available_batches(pages, target, SUBMITTALS.name, process_batch)
