"""Compute corrections to stored history.

Each operator works on a narrow projection and returns rows keyed by ``row_no``. Because ``row_no`` is unique,
the corrections join back onto the full-width versions without skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.values import to_struct
from hireledger.operators.relational import get_latest_rows, union_batches
from hireledger.operators.skew import with_previous, with_running_max
from hireledger.operators.versions import (
    OPEN_END,
    VALIDITY,
    VERSION_ORDER,
    current_versions,
)
from hireledger.session import materialize


def compute_end_date_fixes(
    history: DataFrame, key: str, keep_gaps: bool = False
) -> DataFrame:
    """Return the corrections that make each version end the day before the next one starts.

    Each correction has a ``new_end``, or null if the version should be dropped. Versions with a null start date
    are dropped, and those sharing a key and start date are deduplicated to the last one written. A key's latest
    version keeps its end date unless it is null or precedes the start date, in which case the version becomes
    open. With ``keep_gaps``, valid end dates are only ever moved earlier.
    """
    dated = history.select("row_no", key, *VALIDITY).filter(
        "effective_date IS NOT NULL"
    )
    day_before_next = F.date_sub(
        F.lead("effective_date").over(
            Window.partitionBy(key).orderBy("effective_date")
        ),
        1,
    )
    valid_end = F.expr("IF(end_date >= effective_date, end_date, NULL)")
    new_end = (F.least if keep_gaps else F.coalesce)(
        day_before_next, valid_end, F.lit(OPEN_END)
    )
    deduped = get_latest_rows(dated, [key, "effective_date"], ["row_no"]).select(
        "row_no", new_end.alias("new_end")
    )
    joined = history.select("row_no", "end_date").join(deduped, "row_no", "left")
    return joined.filter("(new_end = end_date) IS NOT TRUE").drop("end_date")


def find_unchanged_runs(
    history: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Find runs of adjacent versions with equal ``tracked_columns``, keyed by the first version's ``row_no``.

    Each run has its maximum ``end_date`` and a ``merged_versions`` count. A version with a null validity date
    forms its own run and does not interrupt any other.
    """
    has_dates = F.expr("effective_date IS NOT NULL AND end_date IS NOT NULL")
    dated = history.filter(has_dates).select(
        "row_no", key, *VALIDITY, to_struct(tracked_columns).alias("state")
    )
    continues_run = (
        "previous.state = state AND datediff(effective_date, previous.end_date) <= 1"
    )
    flagged = materialize(
        with_previous(
            dated, key, VERSION_ORDER, to_struct(["state", "end_date"]), "previous"
        ).selectExpr(
            "row_no", key, *VALIDITY, f"({continues_run}) IS NOT TRUE AS starts_run"
        )
    )
    first_version = F.when(F.col("starts_run"), to_struct(VERSION_ORDER))
    runs = (
        with_running_max(flagged, key, VERSION_ORDER, first_version, "first")
        .groupBy("first.row_no")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("merged_versions"))
    )
    return union_batches(
        runs,
        history.filter(~has_dates).selectExpr(
            "row_no", "end_date", "1L AS merged_versions"
        ),
    )


def lookup_source_values(
    history: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the source's ``columns`` for each matching current version, with ``was_stale`` set if they differ."""
    current = current_versions(
        history.select("row_no", key, *VALIDITY, to_struct(columns).alias("stored")),
        key,
    )
    was_stale = (F.col("stored") != to_struct(columns)).alias("was_stale")
    return current.join(source.select(key, *columns), key).select(
        "row_no", *columns, was_stale
    )
