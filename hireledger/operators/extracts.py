"""Build source snapshots and daily batches from landed extracts, and parse paginated responses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.entities import SUBMITTALS
from hireledger.entities.spec import CREATED, EXTRACT_DATE, MODIFIED, Entity
from hireledger.functions.instants import run_date_of, window_bounds
from hireledger.operators.conform import (
    conform,
    conform_checked,
    reject_reason,
    filter_valid_rows,
)
from hireledger.operators.relational import (
    changed_between,
    created_since,
    get_latest_rows,
)

# Order a record's versions by modification time, breaking ties by extract date.
RECENCY_COLUMNS = (MODIFIED, EXTRACT_DATE)


def get_latest_records(
    extract: DataFrame, entity: Entity, *partition_by: str, on: date | None = None
) -> DataFrame:
    """Return the latest raw row per source key and any ``partition_by`` columns, among rows landed by ``on``."""
    if not entity.dated:
        return extract
    landed = extract if on is None else extract.filter(F.col(EXTRACT_DATE) <= on)
    required_columns = dict.fromkeys(
        [*entity.source_types, *RECENCY_COLUMNS, *partition_by]
    )
    return get_latest_rows(
        landed.selectExpr(*required_columns),
        [entity.source_key, *partition_by],
        RECENCY_COLUMNS,
    )


def get_source_state(
    extract: DataFrame, entity: Entity, on: date | None = None
) -> DataFrame:
    """Return the CRM state as of ``on`` (default: latest), one typed row per record, including soft deletes."""
    return conform(get_latest_records(extract, entity, on=on), entity)


def build_snapshot_batch(
    extract: DataFrame, entity: Entity, on: date | None = None
) -> DataFrame:
    """Build a load batch with the same rows as ``get_source_state``, setting ``reject_reason`` on invalid ones."""
    return conform_checked(get_latest_records(extract, entity, on=on), entity)


def split_snapshot(
    extract: DataFrame, entity: Entity, on: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``build_snapshot_batch`` into valid and rejected rows.

    Rejects are the unparseable rows that are also their record's latest version. Filtering first means only
    unparseable rows are shuffled a second time with all their columns.
    """
    unparseable = get_latest_records(
        extract.filter(reject_reason(entity).isNotNull()), entity, on=on
    )
    rejected = unparseable.join(
        get_latest_records(extract, entity.only([]), on=on),
        [entity.source_key, *RECENCY_COLUMNS],
        "semi",
    )
    return filter_valid_rows(
        build_snapshot_batch(extract, entity, on)
    ), conform_checked(rejected, entity)


def build_daily_batch(extract: DataFrame, entity: Entity, run_date: date) -> DataFrame:
    """Conform and validate the records in a day's extract that were created or modified within its window."""
    landed = extract.filter(F.col(EXTRACT_DATE) == run_date)
    return build_snapshot_batch(
        changed_between(landed, [CREATED, MODIFIED], *window_bounds(run_date)), entity
    )


def is_in_extract_window() -> Column:
    """Return a predicate for raw rows created or modified within their extract date's window."""
    extract_date = F.col(EXTRACT_DATE)
    return run_date_of(CREATED).eqNullSafe(extract_date) | run_date_of(
        MODIFIED
    ).eqNullSafe(extract_date)


def build_batches_by_day(
    raw: DataFrame, entity: Entity, effective_date: Column
) -> DataFrame:
    """Add ``effective_date``, then conform and validate the latest row per record and date."""
    latest = get_latest_records(
        raw.withColumn("effective_date", effective_date), entity, "effective_date"
    )
    return conform_checked(latest, entity, effective_date="effective_date")


def build_daily_batches(extract: DataFrame, entity: Entity) -> DataFrame:
    """Build the daily batch for every extract date, using that date as each row's ``effective_date``."""
    return build_batches_by_day(
        extract.filter(is_in_extract_window()), entity, F.col(EXTRACT_DATE)
    )


def union_rows_to_replay(
    incoming: DataFrame, merged: DataFrame, entity: Entity
) -> DataFrame:
    """Union incoming raw rows with already ``merged`` rows from each key's earliest incoming extract date onward.

    A late-arriving row can turn a subsequent no-op into a change, so those rows must be replayed.
    """
    min_dates = incoming.groupBy(F.col(entity.source_key).alias("_record")).agg(
        F.min(EXTRACT_DATE).alias("_first")
    )
    needs_replay = F.expr(f"{entity.source_key} = _record AND {EXTRACT_DATE} >= _first")
    return incoming.unionByName(
        get_latest_records(merged, entity, EXTRACT_DATE).join(
            min_dates, needs_replay, "left_semi"
        )
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Explode response pages into one raw row per non-null record, with its 1-based position on the page."""
    exploded = pages.selectExpr(
        "response_id", "page_no", "posexplode(records) AS (position, record)"
    )
    non_null = exploded.filter("record IS NOT NULL")
    return non_null.selectExpr(
        "response_id", "page_no", "position + 1 AS record_no", "record.*"
    )


def parse_submittals(pages: DataFrame, entity: Entity = SUBMITTALS) -> DataFrame:
    """Parse records with a non-null id into typed rows, keeping duplicates."""
    return conform(page_records(pages).filter("id IS NOT NULL"), entity)


def deduplicate_submittals(pages: DataFrame, since: date | None = None) -> DataFrame:
    """Parse submittals and drop exact duplicates. Conflicting rows for an id are kept, as their recency is unknown."""
    records = parse_submittals(pages)
    return (
        records if since is None else created_since(records, "created_date", since)
    ).distinct()
