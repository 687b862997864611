"""Data quality checks on landed extracts, run before a load depends on them."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities.spec import CREATED, EXTRACT_DATE, MODIFIED, Entity
from hireledger.functions import instants
from hireledger.operators.extracts import is_in_extract_window
from hireledger.operators.relational import get_latest_rows, union_batches

# Child entity -> foreign key column -> referenced parent entity.
FOREIGN_KEYS = {
    "jobs": {"company": "companies", "fee_tier": "fee_tiers", "owner_id": "users"},
    "placements": {
        "job": "jobs",
        "fee_tier": "fee_tiers",
        "billing_term": "billing_terms",
    },
    "contacts": {"company_id": "companies"},
    "users": {"manager_id": "users"},
    "submittals": {"job_id": "jobs"},
}


def check_responses(pages: DataFrame) -> DataFrame:
    """Compare received and expected record counts per paginated response, and flag whether it is ``complete``.

    A page fetched more than once is counted once, using its largest record count.
    """
    return (
        pages.groupBy("response_id", "page_no")
        .agg(
            F.expr("max(array_size(records.id)) AS size"),
            F.expr("max(total_size) AS announced"),
            F.expr("max(done IS TRUE) AS is_last"),
        )
        .groupBy("response_id")
        .agg(
            F.expr("count(size) AS pages_received"),
            F.expr("coalesce(sum(size), 0) AS records_received"),
            F.expr("max(announced) AS announced"),
            F.expr("max(is_last) AS has_last_page"),
        )
        .withColumn(
            "complete", F.expr("has_last_page AND records_received <=> announced")
        )
    )


def count_by_window(extract: DataFrame, entity: Entity) -> DataFrame:
    """Count records per daily window: created, modified, either of the two, and timestamped exactly at the cutoff."""
    flag_columns = ("created", "modified", "touched", "on_cut")
    record_flags = (
        extract.selectExpr(
            entity.source_key,
            f"posexplode(array({CREATED}, {MODIFIED})) AS (kind, instant)",
        )
        .groupBy(instants.run_date_of("instant").alias("run_date"), entity.source_key)
        .agg(
            F.expr("max(kind = 0) AS created"),
            F.expr("max(kind = 1) AS modified"),
            F.expr("true AS touched"),
            F.max(instants.is_at_cutoff("instant")).alias("on_cut"),
        )
    )
    return (
        record_flags.groupBy("run_date")
        .agg(*(F.count_if(name).alias(name) for name in flag_columns))
        .select(
            "run_date",
            instants.window_start("run_date").alias("window_start_utc"),
            instants.window_start("run_date", instants.LOCAL_ZONE).alias(
                "window_start_local"
            ),
            instants.format_date("run_date", "MM_dd_yyyy").alias("file_label"),
            *(F.col(name).alias(f"{name}_{entity.name}") for name in flag_columns),
        )
    )


def get_expected_days(
    extracts: Sequence[DataFrame], until: date | None = None
) -> DataFrame:
    """Build an ``extract_date`` calendar from the earliest extract to ``until`` (default: the latest extract)."""
    dates = union_batches(*(extract.select(EXTRACT_DATE) for extract in extracts))
    first_day, last_day = dates.agg(F.min(EXTRACT_DATE), F.max(EXTRACT_DATE)).first()
    first_day = first_day or until
    last_day = until or last_day
    offsets = dates.sparkSession.range(
        (last_day - first_day).days + 1 if first_day else 0, numPartitions=1
    )
    return offsets.select(
        F.date_add(F.lit(first_day).cast("date"), F.col("id").cast("int")).alias(
            EXTRACT_DATE
        )
    )


def compute_daily_volumes(
    extract: DataFrame, entity: Entity, expected_days: DataFrame
) -> DataFrame:
    """Count rows, distinct in-window records, duplicates and out-of-window rows for each of ``expected_days``.

    A day is flagged ``thin`` (low volume) if its in-window record count is zero or less than half the daily median.
    """
    updates = extract.groupBy(EXTRACT_DATE, entity.source_key, MODIFIED).agg(
        F.count("*").alias("copies"), F.max(is_in_extract_window()).alias("in_window")
    )
    daily_counts = updates.groupBy(EXTRACT_DATE).agg(
        F.expr("sum(copies) AS landed_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        F.expr("sum(IF(in_window, 0, copies)) AS outside_window"),
        F.expr(
            f"count(DISTINCT IF(in_window, {entity.source_key}, NULL)) AS batch_records"
        ),
    )
    return (
        expected_days.join(daily_counts, EXTRACT_DATE, "left")
        .fillna(0)
        .withColumn(
            "thin",
            F.expr(
                "batch_records = 0 OR 2 * batch_records < median(batch_records) OVER ()"
            ),
        )
    )


def find_missed_updates(
    extract: DataFrame, entity: Entity, full_extract_date: date
) -> DataFrame:
    """Find records whose latest update landed outside its window, so no daily load will ever merge it."""
    is_loaded = is_in_extract_window() | (F.col(EXTRACT_DATE) <= full_extract_date)
    updates = extract.groupBy(F.col(entity.source_key).alias(entity.key), MODIFIED).agg(
        F.min(EXTRACT_DATE).alias("landed_on"), F.max(is_loaded).alias("is_loaded")
    )
    return (
        get_latest_rows(updates, [entity.key], [MODIFIED])
        .filter("NOT is_loaded")
        .select(entity.key, instants.run_date_of(MODIFIED).alias("due_on"), "landed_on")
        .withColumn("days_late", F.datediff("landed_on", "due_on"))
    )


def _unpivot_foreign_keys(df: DataFrame, child: str) -> DataFrame:
    structs = [
        f"struct('{child}.{column}', '{parent}', string({column}))"
        for column, parent in FOREIGN_KEYS[child].items()
    ]
    return df.selectExpr(f"inline(array({', '.join(structs)})) AS (link, parent, id)")


def count_orphans(
    children: Mapping[str, DataFrame], parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Count child rows, null references and orphaned references for each of ``FOREIGN_KEYS``.

    ``parent_ids`` maps each entity to a single-column DataFrame of ids, which may contain duplicates. Each child is
    scanned once and pre-aggregated by foreign key value before a single join, so a skewed key contributes one row.
    """
    references = union_batches(
        *(_unpivot_foreign_keys(children[child], child) for child in FOREIGN_KEYS)
    )
    parents = union_batches(
        *(
            ids.toDF("id").selectExpr(f"'{name}' AS parent", "id", "true AS found")
            for name, ids in parent_ids.items()
        )
    )
    key_counts = (
        references.groupBy("link", "parent", "id")
        .count()
        .join(parents.distinct(), ["parent", "id"], "left")
    )
    fk_names = [
        f"{child}.{column}"
        for child, fk_columns in FOREIGN_KEYS.items()
        for column in fk_columns
    ]
    all_fks = references.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(fk_names)).alias("link")
    )
    is_orphan = "id IS NOT NULL AND found IS NULL"
    return (
        key_counts.unionByName(
            all_fks.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("link")
        .agg(
            F.expr("sum(count) AS child_rows"),
            F.expr("sum(IF(id IS NULL, count, 0)) AS null_rows"),
            F.expr(f"sum(IF({is_orphan}, count, 0)) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS missing_keys"),
        )
    )
