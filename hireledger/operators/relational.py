"""Filters, semi and anti joins, and parent-child joins shared by the loads and audits."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.rules import RETENTION_CUTOFF, FilterRules, is_retained
from hireledger.functions.values import quoted, to_struct
from hireledger.operators.skew import salted_join


def changed_between(
    df: DataFrame,
    time_columns: Sequence[str],
    start: int,
    end: int,
    include_start: bool = True,
) -> DataFrame:
    """Return rows where any of ``time_columns`` falls between ``start`` and ``end`` (exclusive).

    The predicate is pushed down to the scan.
    """
    start_op = operator.ge if include_start else operator.gt
    conditions = [
        start_op(F.col(name), start) & (F.col(name) < end) for name in time_columns
    ]
    return df.filter(reduce(operator.or_, conditions))


def created_since(
    df: DataFrame, column: str, start: int | date, end: int | date | None = None
) -> DataFrame:
    """Return rows created on or after ``start`` and, if given, before ``end``. Nulls are excluded."""
    filtered = df.filter(F.col(column) >= start)
    return filtered if end is None else filtered.filter(F.col(column) < end)


def retained(
    df: DataFrame, column: str = "closed_date", cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Return rows that were never closed, or were closed on or after the cutoff."""
    return df.filter(is_retained(column, cutoff))


def archive_before(
    df: DataFrame, column: str = "closed_date", cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Return rows closed before the cutoff, the exact complement of ``retained``."""
    return df.filter(F.col(column) < cutoff)


def exclude_soft_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. Rows with a null ``is_deleted`` flag are also excluded."""
    return df.filter("NOT is_deleted")


def filter_by_rules(df: DataFrame, rules: FilterRules) -> DataFrame:
    """Return rows that satisfy all the rules."""
    return df.filter(rules.passed())


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``measures`` aggregated over the key's rows.

    This uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(to_struct(value_columns), to_struct(order_by)).alias("_row"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    select_exprs = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return latest.selectExpr(*select_exprs, *measures)


def _join_to_keys(
    df: DataFrame, keys: DataFrame, on: str, how: str, spread_by: str | None
) -> DataFrame:
    distinct_keys = keys.select(on).distinct()
    if spread_by:
        return salted_join(df, distinct_keys, on, how, spread_by)
    return df.join(distinct_keys.toDF("_key"), F.col(on) == F.col("_key"), how)


def semi_join_keys(
    df: DataFrame, keys: DataFrame, on: str, spread_by: str | None = None
) -> DataFrame:
    """Return rows whose ``on`` occurs in ``keys``. Pass ``spread_by`` unless ``on`` is unique in ``df``."""
    return _join_to_keys(df, keys, on, "left_semi", spread_by)


def exclude_keys(
    df: DataFrame, keys: DataFrame, on: str, spread_by: str | None = None
) -> DataFrame:
    """Return rows whose ``on`` is null or not in ``keys``. Pass ``spread_by`` unless ``on`` is unique in ``df``."""
    return _join_to_keys(df, keys, on, "left_anti", spread_by)


def update_columns(df: DataFrame, updates: DataFrame, on: str) -> DataFrame:
    """Overwrite columns in matching rows with the values from ``updates``, including nulls.

    ``on`` must be unique on both sides.
    """
    value_columns = [name for name in updates.columns if name != on]
    packed_updates = updates.select(
        F.col(on).alias("_key"), to_struct(value_columns).alias("_extra")
    )
    return df.join(packed_updates, F.col(on) == F.col("_key"), "left").selectExpr(
        *(
            (
                f"IF(_extra IS NULL, {column}, _extra.{column}) AS {column}"
                if name in value_columns
                else column
            )
            for name, column in zip(df.columns, map(quoted, df.columns))
        )
    )


def filter_by_parent(
    children: DataFrame,
    parents: DataFrame,
    foreign_key: str,
    parent_key: str,
    condition: Column,
    spread_by: str,
) -> DataFrame:
    """Return child rows whose parent satisfies ``condition``, with the parent's columns and ``has_parent``.

    For orphaned rows, the condition is evaluated with nulls in the parent's columns.
    """
    flagged_parents = parents.withColumnRenamed(parent_key, foreign_key).withColumn(
        "has_parent", F.lit(True)
    )
    joined = salted_join(children, flagged_parents, foreign_key, "left", spread_by)
    return joined.withColumn("has_parent", F.col("has_parent").isNotNull()).filter(
        condition
    )


def upsert(
    target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert a batch into the target, replacing entire rows with matching keys and inserting the rest.

    With ``order_by``, the batch may contain several rows per key, and a row only replaces an older one.
    """
    if order_by:
        stored_order = target.select(key, to_struct(order_by).alias("_stored_order"))
        joined = get_latest_rows(batch, [key], order_by).join(stored_order, key, "left")
        is_stale = (to_struct(order_by) <= F.col("_stored_order")).eqNullSafe(True)
        batch = joined.filter(~is_stale).drop("_stored_order")
    return exclude_keys(target, batch, key).unionByName(batch)
