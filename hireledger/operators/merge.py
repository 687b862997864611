"""Merge batches into effective-dated history (a Type 2 slowly changing dimension).

A merge has two phases. ``classify_changes`` assigns a change type to each batch row; its result is only as
large as the batch, and also feeds the rejects, the export and the counts. ``apply_changes`` then closes
superseded versions and appends new ones. Closed versions bypass every join.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.errors import ColumnMismatchError
from hireledger.functions.values import to_struct
from hireledger.operators.conform import REJECT_REASON
from hireledger.operators.relational import get_latest_rows, union_batches
from hireledger.operators.skew import lookup_join
from hireledger.operators.versions import OPEN_END, VALIDITY, is_open, open_versions

CLASSIFICATION_COLUMNS = ("change_type", "open_versions", REJECT_REASON)
_METADATA_COLUMNS = {"row_no", *VALIDITY, *CLASSIFICATION_COLUMNS}
_NEW_VERSION_PREDICATE = "change_type IN ('new', 'changed')"


def require_same_columns(
    batch_columns: Collection[str], history_columns: Collection[str]
) -> None:
    """Raise ``ColumnMismatchError`` unless a batch and its history have the same business columns."""
    incoming = set(batch_columns) - _METADATA_COLUMNS
    stored = set(history_columns) - _METADATA_COLUMNS
    if incoming != stored:
        raise ColumnMismatchError(
            "the batch does not match its history", stored - incoming, incoming - stored
        )


def get_tracked_columns(
    batch: DataFrame, history: DataFrame, key: str, ignore: Collection[str]
) -> list[str]:
    """Return the columns used for change detection, after validating that both sides have them."""
    require_same_columns(batch.columns, history.columns)
    return [
        name for name in batch.columns if name not in {key, *ignore, *_METADATA_COLUMNS}
    ]


def scd2_init(df: DataFrame, run_date: date) -> DataFrame:
    """Initialize rows as open versions effective from the run date."""
    return df.withColumns(
        {"effective_date": F.lit(run_date), "end_date": F.lit(OPEN_END)}
    )


def assign_row_numbers(df: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Assign unique, not necessarily consecutive, ``row_no`` values greater than any in ``existing``."""
    max_row_no = (
        F.lit(0)
        if existing is None
        else existing.selectExpr("coalesce(max(row_no), 0)").scalar()
    )
    return df.select(
        (max_row_no + 1 + F.monotonically_increasing_id()).alias("row_no"), "*"
    )


def classify_changes(
    batch: DataFrame,
    history: DataFrame,
    key: str,
    ignore: Collection[str] = (),
    compare: bool = True,
) -> DataFrame:
    """Add ``change_type``, ``open_versions`` and ``reject_reason`` to a batch that has ``effective_date``.

    A row is ``rejected`` if it already has a reject reason, has a null key, or predates an open version of its
    key; ``new`` if the key has no open version; ``unchanged`` if the key has exactly one and it matches on all
    columns outside ``ignore``; and ``changed`` otherwise. If ``compare`` is false, no row is classified as
    unchanged. History is filtered to the batch's keys before any further processing.
    """
    tracked_columns = get_tracked_columns(batch, history, key, ignore)
    tracked_values = (
        to_struct(tracked_columns) if compare else F.lit(None).cast("boolean")
    )
    open_summary = (
        open_versions(history)
        .join(batch.select(key), key, "left_semi")
        .groupBy(key)
        .agg(
            F.expr("count(*) AS _open"),
            F.expr("max(effective_date) AS _last_start"),
            F.any_value(tracked_values).alias("_values"),
        )
    )
    reject_reason = F.expr(
        f"""coalesce(
        {REJECT_REASON if REJECT_REASON in batch.columns else "NULL"},
        IF(`{key}` IS NULL, 'missing key', NULL),
        IF(_last_start > effective_date, concat('an open version starts later, on ', _last_start), NULL))"""
    )
    change_type = (
        F.when(reject_reason.isNotNull(), "rejected")
        .when(F.expr("_open IS NULL"), "new")
        .when(F.expr("_open = 1") & (tracked_values == F.col("_values")), "unchanged")
        .otherwise("changed")
    )
    classification = dict(
        zip(
            CLASSIFICATION_COLUMNS,
            [change_type, F.expr("coalesce(_open, 0)"), reject_reason],
        )
    )
    return (
        batch.join(open_summary, key, "left")
        .withColumns(classification)
        .drop("_open", "_last_start", "_values")
    )


def classify_days(
    batches: DataFrame,
    history: DataFrame,
    key: str,
    ignore: Collection[str] = (),
    compare: bool = True,
) -> DataFrame:
    """Classify several daily batches at once, as if they were merged sequentially.

    Once a row is accepted, its key has exactly one open version, which equals that row. So only a key's
    first accepted row is compared with history, and each later row with the previous accepted one. A key has
    at most one row per day, which bounds the window size.
    """
    tracked_values = to_struct(get_tracked_columns(batches, history, key, ignore))
    window_clause = f"IGNORE NULLS OVER (PARTITION BY `{key}` ORDER BY effective_date)"
    type_if_equal = f"IF({compare}, 'unchanged', 'changed')"
    next_start = (
        f"lead(IF({_NEW_VERSION_PREDICATE}, effective_date, NULL)) {window_clause}"
    )
    return (
        classify_changes(batches, history, key, ignore, compare)
        .withColumn(
            "_accepted", F.when(F.col("change_type") != "rejected", tracked_values)
        )
        .withColumn("_repeats", F.expr(f"_accepted = lag(_accepted) {window_clause}"))
        .withColumns(
            {
                "change_type": F.expr(
                    f"IF(_repeats IS NULL, change_type, IF(_repeats, {type_if_equal}, 'changed'))"
                ),
                "open_versions": F.expr("IF(_repeats IS NULL, open_versions, 1)"),
            }
        )
        .withColumn(
            "end_date",
            F.expr(f"coalesce(date_sub({next_start}, 1), DATE '{OPEN_END}')"),
        )
        .drop("_accepted", "_repeats")
    )


def get_new_versions(classified: DataFrame) -> DataFrame:
    """Return the rows of a classified batch that start a new version."""
    return classified.filter(_NEW_VERSION_PREDICATE).drop(*CLASSIFICATION_COLUMNS)


def get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected rows of a classified batch, with their effective date and reject reason."""
    return classified.filter("change_type = 'rejected'").drop(
        "change_type", "open_versions"
    )


def get_affected_keys(classified: DataFrame, key: str) -> DataFrame:
    """Return the keys of a classified batch, with their change type and open version count."""
    return classified.select(key, "change_type", "open_versions")


def change_measures() -> dict[str, Column]:
    """Return the aggregate expressions that compute merge metrics for a classified batch."""
    change_types = ("rejected", "new", "unchanged", "changed")
    return {
        "batch_keys": F.expr("count(*)"),
        **{
            f"{change_type}_keys": F.expr(f"count_if(change_type = '{change_type}')")
            for change_type in change_types
        },
        "closed_rows": F.expr(
            "coalesce(sum(IF(change_type = 'changed', open_versions, 0)), 0)"
        ),
        "appended_rows": F.expr(f"count_if({_NEW_VERSION_PREDICATE})"),
    }


def summarize_changes(classified: DataFrame) -> DataFrame:
    """Return a single row of ``change_measures``, all zero for an empty batch."""
    return classified.agg(
        *(measure.alias(name) for name, measure in change_measures().items())
    )


def close_versions(
    history: DataFrame, new_versions: DataFrame, key: str, keep_replaced: bool = False
) -> DataFrame:
    """Close each key's open versions on the day before its earliest new version starts.

    An open version with the same start date as that new version is dropped, which makes reruns idempotent.
    With ``keep_replaced`` it is kept, with an end date before its start date.
    """
    next_starts = new_versions.groupBy(key).agg(
        F.expr("min(effective_date) AS _next_start")
    )
    updated = (
        lookup_join(open_versions(history), next_starts, key, "left")
        .filter(f"{keep_replaced} OR (effective_date = _next_start) IS NOT TRUE")
        .withColumn("end_date", F.expr("coalesce(date_sub(_next_start, 1), end_date)"))
        .drop("_next_start")
    )
    return union_batches(history.filter(~is_open()), updated)


def apply_changes(
    history: DataFrame,
    classified: DataFrame,
    key: str,
    number_after: DataFrame | None = None,
    keep_replaced: bool = False,
) -> DataFrame:
    """Apply a classified batch to history. If ``history`` is a subset, pass the full table as ``number_after``."""
    new_versions = get_new_versions(classified)
    numbered = assign_row_numbers(
        new_versions, history if number_after is None else number_after
    )
    return union_batches(
        close_versions(history, new_versions, key, keep_replaced), numbered
    )


def roll_back_versions(
    versions: DataFrame, batch: DataFrame, key: str, row_no_watermark: int
) -> DataFrame:
    """Roll each key in a batch back to its state before its earliest effective date in that batch.

    ``versions`` must be open or have been closed by a merge. Those that merges added on or after that date,
    which have a ``row_no`` above ``row_no_watermark``, are flagged as ``undone``. The others that were valid
    up to that date are reopened.
    """
    rollback_dates = batch.groupBy(key).agg(F.expr("min(effective_date) AS _since"))
    is_rolled_back = F.expr(
        f"(row_no > {row_no_watermark} AND effective_date >= _since) IS TRUE"
    )
    end_date = F.expr(
        f"IF(end_date >= date_sub(_since, 1), DATE '{OPEN_END}', end_date)"
    )
    joined = lookup_join(versions, rollback_dates, key, "left")
    return joined.withColumns({"undone": is_rolled_back, "end_date": end_date}).drop(
        "_since"
    )


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    run_date: date,
    ignore: Collection[str] = (),
    order_by: Sequence[str] = (),
    compare: bool = True,
) -> DataFrame:
    """Merge one day's batch into history as a single lazy plan. Keys absent from the batch are unaffected.

    The batch must have one row per key unless ``order_by`` is given, in which case it is deduplicated to the
    latest row per key. It may be an incremental batch or a full snapshot.
    """
    deduped = (
        get_latest_rows(batch, [key], [*order_by, *batch.columns])
        if order_by
        else batch
    )
    classified = classify_changes(
        scd2_init(deduped, run_date), history, key, ignore, compare
    )
    return apply_changes(history, classified, key)
