"""Checks on SCD2 history: date range integrity, column profiling and key-level reconciliation with the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.entities import Entity
from hireledger.functions.values import is_blank_sql, quoted, to_struct
from hireledger.operators.conform import stored_forms, with_parsed_columns
from hireledger.operators.diff import differing_columns
from hireledger.operators.merge import get_tracked_columns
from hireledger.operators.versions import is_open

_VIOLATION_TYPES = ("undated", "reversed", "overlapping", "gaps")


def find_integrity_violations(history: DataFrame, key: str) -> DataFrame:
    """Find keys without exactly one open version, or with missing dates, reversed date ranges, overlaps or gaps.

    Versions are pre-aggregated by effective date, so the window holds at most one row per day. Among valid versions
    with the same effective date, all but the first count as overlapping; the first is compared with earlier dates.
    """
    per_effective_date = history.groupBy(key, "effective_date").agg(
        F.expr("count(*) AS versions"),
        F.count_if(is_open()).alias("open_versions"),
        F.expr("count_if(effective_date IS NULL OR end_date IS NULL) AS undated"),
        F.expr("count_if(end_date < effective_date) AS reversed"),
        F.expr("count_if(end_date >= effective_date) AS sound"),
        F.expr("max(IF(end_date >= effective_date, end_date, NULL)) AS reach"),
    )
    preceding_rows = (
        Window.partitionBy(key)
        .orderBy("effective_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_effective_date.withColumn(
            "distance",
            F.datediff("effective_date", F.max("reach").over(preceding_rows)),
        )
        .selectExpr(
            "*",
            "IF(distance <= 0, sound, greatest(sound - 1, 0)) AS overlapping",
            "IF(sound > 0 AND distance > 1, 1, 0) AS gaps",
        )
        .groupBy(key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("versions", "open_versions", *_VIOLATION_TYPES)
            )
        )
        .filter(f"open_versions != 1 OR {' + '.join(_VIOLATION_TYPES)} > 0")
    )


def reconcile_keys(source: DataFrame, history: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys that differ between source and history, each with a ``finding``, as input for a repair."""
    tracked_columns = get_tracked_columns(source, history, entity.key, entity.untracked)
    history_by_key = history.groupBy(entity.key).agg(
        F.count_if(is_open()).alias("opens"),
        F.any_value(
            F.when(is_open(), to_struct(tracked_columns)), ignoreNulls=True
        ).alias("old"),
    )
    finding_sql = """CASE
        WHEN new IS NULL THEN IF(opens > 0, 'not_in_source', NULL)
        WHEN opens IS NULL THEN 'never_stored'
        WHEN opens = 0 THEN 'no_open_version'
        WHEN opens > 1 THEN 'several_open'
        WHEN old != new THEN 'stale'
    END"""
    diff_count = F.when(
        F.col("finding") == "stale",
        F.size(differing_columns("old", "new", tracked_columns)),
    )
    return (
        source.select(entity.key, to_struct(tracked_columns).alias("new"))
        .join(history_by_key, entity.key, "full")
        .withColumn("finding", F.expr(finding_sql))
        .filter("finding IS NOT NULL")
        .select(
            entity.key,
            "finding",
            F.expr("coalesce(opens, 0) AS open_versions"),
            diff_count.alias("differing_columns"),
        )
    )


def profile_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Count the null, blank, unparseable and valid values in each stored column in a single scan."""
    parsed_df, unparseable_exprs = with_parsed_columns(df, entity)
    blank_exprs = {
        name: is_blank_sql(name, fmt.raw_type)
        for name, fmt in stored_forms(df, entity).items()
    }
    count_exprs = [
        f"""array(count({name}), count(IF({blank_exprs.get(name, "false")}, 1, NULL)),
                  count(IF({unparseable_exprs.get(name, "false")}, 1, NULL))) AS {name}"""
        for name in df.drop("row_no").columns
    ]
    return (
        parsed_df.selectExpr("count(*) AS _rows", *count_exprs)
        .unpivot("_rows", None, "column_name", "tally")
        .selectExpr(
            "column_name",
            "_rows - tally[0] AS null_cells",
            "tally[1] AS blank_cells",
            "tally[2] AS unreadable_cells",
            "tally[0] - tally[1] - tally[2] AS good_cells",
        )
    )


def fingerprint_table(df: DataFrame, key: str) -> DataFrame:
    """Return one row of control totals to detect a lossy copy: rows, keys, nulls, empty strings and text length."""
    columns = [quoted(name) for name in df.columns]
    string_columns = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    metrics = {
        "null_cells": [f"IF({column} IS NULL, 1, 0)" for column in columns],
        "empty_cells": [f"IF({column} = '', 1, 0)" for column in string_columns],
        "text_length": [f"coalesce(length({column}), 0)" for column in string_columns],
    }
    row_metrics = df.selectExpr(
        key,
        *(f"{' + '.join(['0L', *terms])} AS {name}" for name, terms in metrics.items()),
    )
    return row_metrics.selectExpr(
        "count(*) AS row_count",
        f"count(DISTINCT {key}) AS key_count",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics),
    )
