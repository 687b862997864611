"""Row counts and count reconciliation between source and warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.rules import INVENTORY, FilterRules


def count_where(
    df: DataFrame,
    condition: Column | None = None,
    column: str = "*",
    name: str = "rows",
) -> DataFrame:
    """Count the rows, or a column's non-null values, that match ``condition``, returning a single row."""
    return (df if condition is None else df.filter(condition)).agg(
        F.count(column).alias(name)
    )


def open_inventory(
    jobs: DataFrame, run_date: date, rules: FilterRules = INVENTORY
) -> DataFrame:
    """Return the open inventory row for the run date. The count is 0 if no job qualifies."""
    job_count = count_where(jobs, rules.passed(), name="open_inventory")
    return job_count.select(F.lit(run_date).alias("effective_date"), "open_inventory")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``column_name`` and non-null ``value``, for low-cardinality columns of the same type.

    ``position`` ranks each column's values by descending frequency, then by ascending value.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    rank_window = Window.partitionBy("column_name").orderBy(F.desc("rows"), "value")
    return counts.withColumn("position", F.row_number().over(rank_window))


def reconcile_counts(
    source: DataFrame, warehouse: DataFrame, group_by: str
) -> DataFrame:
    """Compare both sides' ``rows`` per ``group_by`` value for exact equality. A missing side counts as 0."""
    combined = source.selectExpr(
        group_by, "rows AS source_count", "0L AS warehouse_count"
    ).unionByName(
        warehouse.selectExpr(group_by, "0L AS source_count", "rows AS warehouse_count")
    )
    return (
        combined.groupBy(group_by)
        .agg(
            F.sum("source_count").alias("source_count"),
            F.sum("warehouse_count").alias("warehouse_count"),
        )
        .selectExpr(
            "*",
            "IF(source_count = warehouse_count, 'Equal', 'Un-Equal') AS status",
            """CASE WHEN source_count > warehouse_count THEN 'source'
                    WHEN source_count < warehouse_count THEN 'warehouse' END AS larger_side""",
            "abs(source_count - warehouse_count) AS gap",
        )
    )


def build_audit_row(
    reconciled: DataFrame,
    entities: Sequence[str],
    run_date: date,
    with_status: bool = True,
) -> DataFrame:
    """Pivot counts reconciled by ``entity`` into a single wide row for the run date."""
    column_templates = {
        "source_{}_count": "source_count",
        "warehouse_{}_count": "warehouse_count",
    }
    if with_status:
        column_templates["{}_check"] = "status"
    pivot_exprs = [
        f"max(IF(entity = '{entity}', {column}, NULL)) AS {template.format(entity)}"
        for entity in entities
        for template, column in column_templates.items()
    ]
    return reconciled.selectExpr(f"DATE '{run_date}' AS effective_date", *pivot_exprs)
