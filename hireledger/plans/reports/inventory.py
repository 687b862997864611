"""Open inventory reports: the daily count from the source, and historical counts derived from job history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.entities import JOBS
from hireledger.functions.rules import INVENTORY, OWN_NAME, FilterRules, inventory_rules
from hireledger.functions.values import to_struct
from hireledger.operators.metrics import open_inventory
from hireledger.operators.timeline import (
    build_calendar,
    merge_adjacent_periods,
    build_timeline,
)
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse

OPEN_INVENTORY = "open_inventory"


def record_open_inventory(
    source: Landing, target: Warehouse, run_date: date, own_name: str = OWN_NAME
) -> None:
    """Count the source's open jobs on ``run_date`` and append the result to the ``open_inventory`` table."""
    rules = inventory_rules(own_name)
    jobs = source.source(JOBS, *rules.columns, on=run_date)
    target.table(OPEN_INVENTORY).append_daily(
        open_inventory(jobs, run_date, rules), run_date
    )


def build_inventory_periods(
    history: DataFrame,
    until: date,
    columns: Sequence[str] = (),
    rules: FilterRules = INVENTORY,
) -> DataFrame:
    """Return the non-overlapping periods in which each job version is in inventory, with its ``columns``.

    Versions that fail the rules enter the timeline with null values, because they may supersede an earlier version.
    """
    values = to_struct(columns) if columns else F.lit(True)
    flagged_df = history.withColumn("counted", F.when(rules.passed(), values))
    periods = build_timeline(flagged_df, JOBS.key, ["counted"], until).filter(
        "counted IS NOT NULL"
    )
    return periods.select(
        JOBS.key, "first_day", "last_day", *(f"counted.{name}" for name in columns)
    )


def compute_daily_levels(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each ``calendar`` row, count the periods that cover the day, start on it, and ended the day before.

    ``calendar`` must have a ``day`` column; any other columns are grouping keys shared with ``periods``. Periods are
    pre-aggregated into daily entry and exit counts, so the running total scans days rather than individual jobs.
    """
    group_keys = [name for name in calendar.columns if name != "day"]
    deltas = periods.selectExpr(
        *group_keys,
        "stack(2, first_day, 1, 0, last_day + 1, 0, 1) AS (day, entered, exited)",
    )
    requested_days = calendar.selectExpr(
        "*", "0 AS entered", "0 AS exited", "true AS asked"
    )
    return (
        deltas.unionByName(requested_days, allowMissingColumns=True)
        .groupBy(*group_keys, "day")
        .agg(
            F.expr("sum(entered) AS entered"),
            F.expr("sum(exited) AS exited"),
            F.expr("max(asked) AS asked"),
        )
        .withColumn(
            "level",
            F.expr("sum(entered - exited)").over(
                Window.partitionBy(*group_keys).orderBy("day")
            ),
        )
        .filter("asked")
        .select(*group_keys, "day", "level", "entered", "exited")
    )


def inventory_by_day(
    history: DataFrame, first_day: date, last_day: date, rules: FilterRules = INVENTORY
) -> DataFrame:
    """Derive daily open inventory from history, with the number of jobs that entered and exited each day."""
    periods = merge_adjacent_periods(
        build_inventory_periods(history, last_day, rules=rules), JOBS.key
    )
    levels = compute_daily_levels(
        periods, build_calendar(history.sparkSession, first_day, last_day)
    )
    return levels.toDF("effective_date", "open_inventory", "entered", "exited")


def inventory_by_company(
    history: DataFrame, first_day: date, last_day: date, rules: FilterRules = INVENTORY
) -> DataFrame:
    """Return each client's open job count, total fees and oldest job age at every month end in the date range."""
    periods = build_inventory_periods(
        history, last_day, ["company", "fee_amount", "open_date"], rules
    )
    return (
        periods.withColumn(
            "first_end", F.last_day(F.greatest("first_day", F.lit(first_day)))
        )
        .filter("first_end <= last_day")
        .withColumn(
            "months",
            F.expr(
                "explode(sequence(0, CAST(datediff(last_day, first_end) / 28 AS INT)))"
            ),
        )
        .withColumn("month_end", F.expr("last_day(add_months(first_end, months))"))
        .filter("month_end <= last_day")
        .groupBy("month_end", "company")
        .agg(
            F.expr("count(*) AS open_jobs"),
            F.expr("CAST(coalesce(sum(fee_amount), 0) AS DECIMAL(28, 2)) AS open_fees"),
            F.expr("datediff(month_end, min(open_date)) AS oldest_days"),
        )
    )
