"""Maintain daily counts of saves, log warnings and open inventory from streams."""

from collections import Counter
from collections.abc import Callable
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.entities import JOBS
from hireledger.entities.spec import EXTRACT_DATE, MODIFIED, Entity
from hireledger.errors import WarehouseError
from hireledger.functions.instants import run_date_of
from hireledger.functions.rules import INVENTORY, FilterRules
from hireledger.functions.values import to_struct
from hireledger.operators.conform import conform
from hireledger.operators.extracts import RECENCY_COLUMNS
from hireledger.plans.logs.entries import in_log_file, mentions_warning, parse_entries
from hireledger.plans.reports.inventory import OPEN_INVENTORY
from hireledger.session import materialize_with_days, observe
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming.drain import run_available_batches

LOG_WARNINGS = "log_warnings"
_INVENTORY_STATE = f"{OPEN_INVENTORY}_state"


def _update_daily_counts(
    events_df: DataFrame,
    target: Warehouse,
    name: str,
    date_column: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Append narrow event rows to ``<name>_seen``, and recompute the affected days' counts in the table ``name``.

    ``aggregate`` must ignore duplicate events. The date filter is pushed down to the scan, so files that hold
    only other days are skipped.
    """
    events_table = target.table(f"{name}_seen")
    counts_table = target.table(name)
    events_df, observation = observe(
        events_df, days=F.expr(f"concat_ws(' ', collect_set(string({date_column})))")
    )
    events_table.append(events_df)
    is_affected = F.col(date_column).isin(
        [date.fromisoformat(text) for text in observation.get["days"].split()]
    )
    recomputed_df = aggregate(events_table.read().filter(is_affected))
    counts_table.replace(
        counts_table.read_or_empty(recomputed_df)
        .filter(~is_affected)
        .unionByName(recomputed_df)
    )


def stream_update_counts(
    stream_df: DataFrame, entity: Entity, target: Warehouse, full_extract_date: date
) -> None:
    """Maintain ``<entity>_saves`` with counts of saves, distinct records and late saves per daily window.

    A save is late if it first landed after both its own run date and ``full_extract_date``.
    """

    def count_saves(events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy("run_date", entity.source_key, MODIFIED)
            .agg(F.min(EXTRACT_DATE).alias("landed"))
            .groupBy("run_date")
            .agg(
                F.count("*").alias("saves"),
                F.count_distinct(entity.source_key).alias(entity.name),
                F.expr(
                    f"count_if(landed > greatest(run_date, DATE '{full_extract_date}')) AS late_saves"
                ),
            )
        )

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        saves_df = batch_df.distinct().withColumn("run_date", run_date_of(MODIFIED))
        _update_daily_counts(
            saves_df, warehouse, f"{entity.name}_saves", "run_date", count_saves
        )

    run_available_batches(
        stream_df.select(entity.source_key, *RECENCY_COLUMNS),
        target,
        f"{entity.name}_saves",
        process_batch,
    )


def stream_warning_counts(lines_df: DataFrame, target: Warehouse) -> None:
    """Maintain ``log_warnings`` with the warning count and first and last warning times per log file and day."""

    def count_warnings(events_df: DataFrame) -> DataFrame:
        return (
            events_df.distinct()
            .groupBy("file_path", "log_date")
            .agg(
                F.count("*").alias("warnings"),
                F.min("logged_at").alias("first_at"),
                F.max("logged_at").alias("last_at"),
            )
        )

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        _update_daily_counts(
            batch_df.distinct(), warehouse, LOG_WARNINGS, "log_date", count_warnings
        )

    warnings_df = parse_entries(
        lines_df.filter(in_log_file() & mentions_warning())
    ).filter("logged_at IS NOT NULL")
    projected_df = warnings_df.selectExpr(
        "file_path", "line_no", "logged_at", "CAST(logged_at AS DATE) AS log_date"
    )
    run_available_batches(projected_df, target, LOG_WARNINGS, process_batch)


def _compute_inventory_deltas(states_df: DataFrame) -> DataFrame:
    """Return the delta (``turn``) for each job and ``day``: 1 if it entered the inventory, -1 if it left, else 0."""
    job_window = Window.partitionBy(JOBS.key).orderBy("day")
    latest_df = states_df.withColumn("counted", F.max("state").over(job_window).counted)
    return latest_df.select(
        "day",
        (F.col("counted") - F.lag("counted", 1, 0).over(job_window)).alias("turn"),
    )


def stream_inventory(
    stream_df: DataFrame, target: Warehouse, rules: FilterRules = INVENTORY
) -> None:
    """Maintain one ``open_inventory`` row per jobs extract, regardless of arrival order.

    ``open_inventory_state`` holds a narrow row per job and extract, bucketed by job, with each day's net delta in its
    commit metadata. A micro-batch computes its jobs' deltas with and without its rows, and applies the difference.
    Each day's inventory is the running total of the deltas.
    """

    def get_latest_daily_states(states_df: DataFrame) -> DataFrame:
        return states_df.groupBy(JOBS.key, "day").agg(F.max("state").alias("state"))

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        inventory_table = warehouse.table(OPEN_INVENTORY)
        state_table = warehouse.table(_INVENTORY_STATE)
        updates_df = conform(
            batch_df,
            JOBS.only(rules.columns),
            day=EXTRACT_DATE,
            recency=to_struct(RECENCY_COLUMNS),
        ).select(
            JOBS.key,
            "day",
            F.struct("recency", rules.passed().cast("int").alias("counted")).alias(
                "state"
            ),
        )
        updates_df, days = materialize_with_days(
            get_latest_daily_states(updates_df), "day"
        )
        if not days:
            return
        if not state_table.exists:
            state_table.publish(
                updates_df.schema, [], notes={"turns": {}, "rules": repr(rules)}
            )
        extracted = state_table.take_out(updates_df, JOBS.key)
        states_df = get_latest_daily_states(extracted.rows.unionByName(updates_df))
        changes_df = _compute_inventory_deltas(states_df).unionByName(
            _compute_inventory_deltas(extracted.rows).withColumn("turn", -F.col("turn"))
        )
        deltas = Counter(state_table.notes["turns"])
        deltas.update(
            {
                str(day): change
                for day, change in changes_df.groupBy("day").sum("turn").collect()
            }
        )
        state_table.replace(
            states_df,
            staged=extracted.rest,
            buckets=extracted.buckets,
            notes={"turns": dict(deltas)},
        )

        running_totals = zip(
            sorted(deltas), accumulate(deltas[day] for day in sorted(deltas))
        )
        values_sql = ", ".join(
            f"(DATE '{day}', {total}L)"
            for day, total in running_totals
            if day >= str(days[0])
        )
        totals_df = warehouse.spark.sql(
            f"VALUES {values_sql} AS figures(effective_date, open_inventory)"
        )
        inventory_table.replace(
            inventory_table.read()
            .join(totals_df, "effective_date", "left_anti")
            .unionByName(totals_df)
        )

    if target.table(_INVENTORY_STATE).notes.get("rules", repr(rules)) != repr(rules):
        raise WarehouseError(
            "the inventory stream was started under other rules, or with another name for the firm"
        )
    if not (inventory_table := target.table(OPEN_INVENTORY)).exists:
        inventory_table.declare("effective_date date, open_inventory bigint")
    required_columns = dict.fromkeys(
        [*JOBS.only(rules.columns).source_types, *RECENCY_COLUMNS]
    )
    run_available_batches(
        stream_df.select(*required_columns), target, OPEN_INVENTORY, process_batch
    )
