"""Read effective-dated history.

A version is valid from ``effective_date`` to ``end_date``, inclusive, and is open if it ends on
9999-12-31. ``row_no`` is unique and increases with each write. Stored history may contain gaps, overlaps,
duplicates and null dates, so when several versions qualify, the latest by ``VERSION_ORDER`` is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.operators.relational import get_latest_rows
from hireledger.operators.skew import salted_join

OPEN_END = date(9999, 12, 31)
VALIDITY = ("effective_date", "end_date")
VERSION_ORDER = ("effective_date", "row_no")


def is_open() -> Column:
    """Return a predicate that is true for open versions and never null."""
    return F.expr(f"end_date <=> DATE '{OPEN_END}'")


def open_versions(history: DataFrame) -> DataFrame:
    """Return all open versions. Inconsistent history may have several per key."""
    return history.filter(is_open())


def current_versions(history: DataFrame, key: str) -> DataFrame:
    """Return the latest open version for each key that has one."""
    return get_latest_rows(open_versions(history), [key], VERSION_ORDER)


def as_of(history: DataFrame, key: str, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the table. ``valid_versions`` exceeds 1 where a key's versions overlap."""
    valid = history.filter(
        (F.col("effective_date") <= as_of_date) & (F.col("end_date") >= as_of_date)
    )
    return get_latest_rows(valid, [key], VERSION_ORDER, valid_versions=F.count("*"))


def join_current(
    children: DataFrame, parents: DataFrame, foreign_key: str, parent_key: str
) -> DataFrame:
    """Join open child versions to their parent's open versions, whose ``row_no`` becomes ``parent_row_no``.

    Orphaned rows are dropped. The result includes the parent's key and omits the validity dates.
    """
    return salted_join(
        open_versions(children)
        .drop(*VALIDITY)
        .withColumnRenamed(foreign_key, parent_key),
        open_versions(parents)
        .drop(*VALIDITY)
        .withColumnRenamed("row_no", "parent_row_no"),
        parent_key,
        "inner",
        spread_by="row_no",
        right_spread_by="parent_row_no",
    )
