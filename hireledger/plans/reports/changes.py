"""Change history reports: column churn, snapshot diffs and job ownership timelines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.entities import JOBS, USERS, Entity
from hireledger.functions.values import to_struct
from hireledger.operators.diff import differing_columns
from hireledger.operators.skew import with_previous
from hireledger.operators.timeline import (
    join_timeline,
    merge_adjacent_periods,
    build_timeline,
)
from hireledger.operators.versions import VALIDITY, VERSION_ORDER, as_of
from hireledger.session import materialize

# Spark's JSON parser cannot read strings longer than this.
MAX_JSON_STRING_LENGTH = 20_000_000


def _pack_tracked_columns(history: DataFrame, entity: Entity) -> DataFrame:
    return history.select(
        "row_no", entity.key, *VALIDITY, to_struct(entity.tracked).alias("state")
    )


def _compact_state(
    state: Column, string_columns: Sequence[str], other_columns: Sequence[str]
) -> Column:
    """Pack a state's string fields into the JSON array ``_json``, or the array ``_raw`` if JSON would be lossy.

    As a separate field, each string adds an offset and padding to a shuffled row, often more than its own length.
    """
    values = F.array(*(state[name] for name in string_columns))
    json_unsafe = F.exists(
        values,
        lambda x: ~F.is_valid_utf8(x) | (F.octet_length(x) > MAX_JSON_STRING_LENGTH),
    )
    return F.struct(
        *(state[name].alias(name) for name in other_columns),
        F.when(json_unsafe, None).otherwise(F.to_json(values)).alias("_json"),
        F.when(json_unsafe, values).alias("_raw"),
    )


def _find_changed_versions(packed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the key, effective date and ``changed`` columns of each version that differs from the previous one."""
    string_columns = [
        name for name, dtype in packed_df.select("state.*").dtypes if dtype == "string"
    ]
    other_columns = [name for name in entity.tracked if name not in string_columns]
    compact_df = packed_df.withColumn(
        "state", _compact_state(F.col("state"), string_columns, other_columns)
    )
    # Pin the partition count, or AQE would coalesce the smaller partitions and give each task more rows to sort.
    num_partitions = int(
        packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = with_previous(
        compact_df,
        entity.key,
        VERSION_ORDER,
        F.col("state"),
        "previous",
        num_partitions,
    )
    # Skip parsing when the packed strings are equal; the unpacked fields are then null on both sides.
    strings_differ = F.expr(
        "NOT (previous._json <=> state._json AND previous._raw <=> state._raw)"
    )
    for state, side in (("previous", "old"), ("state", "new")):
        values = F.when(
            strings_differ,
            F.coalesce(f"{state}._raw", F.from_json(f"{state}._json", "array<string>")),
        )
        unpacked = F.struct(
            *(
                F.get(side, index).alias(name)
                for index, name in enumerate(string_columns)
            )
        )
        pairs = pairs.withColumn(side, values).withColumn(side, unpacked)
    changed = F.concat(
        differing_columns("previous", "state", other_columns),
        differing_columns("old", "new", string_columns),
    )
    return pairs.filter("previous != state").select(
        entity.key, "effective_date", changed.alias("changed")
    )


def compute_column_churn(history: DataFrame, entity: Entity) -> DataFrame:
    """Count changes, distinct affected records and single-column changes per month and tracked column."""
    dated_versions = _pack_tracked_columns(history, entity).filter(
        "effective_date IS NOT NULL"
    )
    return (
        _find_changed_versions(dated_versions, entity)
        .selectExpr(
            entity.key,
            "trunc(effective_date, 'month') AS month",
            "size(changed) = 1 AS alone",
            "explode_outer(changed) AS column_name",
        )
        .groupBy("month", "column_name")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct(entity.key).alias(entity.name),
            F.count_if("alone").alias("sole_changes"),
        )
    )


def diff_snapshots(
    history: DataFrame, entity: Entity, old_day: date, new_day: date
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between two dates, with their old and new states."""
    packed_df = _pack_tracked_columns(history, entity)
    old_df, new_df = (
        as_of(packed_df, entity.key, day).selectExpr(entity.key, f"state AS {side}")
        for side, day in (("old", old_day), ("new", new_day))
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_columns = F.array_join(differing_columns("old", "new", entity.tracked), ",")
    return (
        old_df.join(new_df, entity.key, "full")
        .filter("NOT old <=> new")
        .withColumn("change_type", F.expr(change_type))
        .withColumn(
            "changed_columns",
            F.when(F.col("change_type") == "changed", changed_columns),
        )
    )


def build_owner_timeline(jobs: DataFrame, users: DataFrame, until: date) -> DataFrame:
    """Split each job's history into periods with a constant owner, owner's manager and owner account status."""
    owners = users.withColumnsRenamed({USERS.key: "owner_id", "active": "owner_active"})
    # Materialized because it is read twice: to detect skewed owner keys, and for the join.
    ownership = materialize(
        merge_adjacent_periods(
            build_timeline(jobs, JOBS.key, ["owner_id"], until), JOBS.key, ["owner_id"]
        )
    )
    return join_timeline(
        ownership,
        owners,
        "owner_id",
        ["manager_id", "owner_active"],
        until,
        spread_by=JOBS.key,
    )
