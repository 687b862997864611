"""Conform raw extracts and legacy warehouse dumps to the warehouse's column names and types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.entities.spec import NUMBER, TEXT, Entity, Form
from hireledger.functions.values import is_blank_sql, clean_text, finite_number, quoted

REJECT_REASON = "reject_reason"


def map_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Apply a mapping of output name to source column or expression in one projection, dropping other columns."""
    return df.select(*mapping.values()).toDF(*mapping)


def is_unparseable(name: str, fmt: Form) -> Column:
    """Return a predicate for non-blank values that fail to parse with the given format."""
    return (
        F.expr(f"({is_blank_sql(name, fmt.raw_type)}) IS FALSE")
        & fmt.read(name).isNull()
    )


def reject_reason(entity: Entity) -> Column:
    """Return a raw row's first parse error in a strict field, with the offending value, or null if it is valid."""
    errors = [
        F.when(
            is_unparseable(field.source, field.form),
            F.concat(F.lit(f"unreadable {field.name}: "), F.col(field.source)),
        )
        for field in entity.fields
        if field.strict
    ]
    return F.coalesce(*errors, F.lit(None).cast("string"))


def conform(raw: DataFrame, entity: Entity, **extra: str | Column) -> DataFrame:
    """Parse raw rows into the entity's schema, appending any ``extra`` columns derived from the raw data."""
    return map_columns(
        raw,
        {field.name: field.form.read(field.source) for field in entity.fields} | extra,
    )


def conform_checked(raw: DataFrame, entity: Entity, **extra: str | Column) -> DataFrame:
    """Apply ``conform`` and set ``reject_reason`` on rows that must not be loaded."""
    return conform(raw, entity, **extra, **{REJECT_REASON: reject_reason(entity)})


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a null ``reject_reason`` and drop that column."""
    return df.filter(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)


def stored_forms(history: DataFrame, entity: Entity) -> dict[str, Form]:
    """Return the format of each history column that needs type conversion or may contain null sentinels."""
    formats = entity.stored_forms
    return {
        name: formats[name]
        for name, dtype in history.dtypes
        if name in formats and formats[name].raw_type == dtype
    }


def conform_stored(
    history: DataFrame, entity: Entity, columns: Sequence[str] = ()
) -> DataFrame:
    """Return history in its target types, whether it is a legacy dump or already migrated.

    Validity dates are parsed but never corrected. Unknown columns pass through so the merge can reject them.
    If ``columns`` is given, keep only those plus the row number, key and validity dates.
    """
    if columns:
        history = history.selectExpr(
            "row_no", *entity.only(columns).columns, "effective_date", "end_date"
        )
    formats = stored_forms(history, entity)
    # Migrated history is already clean. Returning it unchanged preserves predicate pushdown on every column.
    if all(fmt.raw_type == fmt.data_type for fmt in formats.values()):
        return history
    numeric_columns = [
        name for name, fmt in entity.stored_forms.items() if fmt is NUMBER
    ]
    cleaned = normalize_missing(
        widen_numerics(history, numeric_columns),
        [name for name in formats if formats[name] is TEXT],
    )
    return cleaned.withColumns(
        {name: fmt.read(name) for name, fmt in formats.items() if fmt.can_fail}
    )


def with_parsed_columns(
    history: DataFrame, entity: Entity
) -> tuple[DataFrame, dict[str, str]]:
    """Return history with parsed columns added, and a SQL failure predicate per column that can fail to parse."""
    formats = {
        name: fmt for name, fmt in stored_forms(history, entity).items() if fmt.can_fail
    }
    parsed = history.withColumns(
        {f"_read_{name}": fmt.read(name) for name, fmt in formats.items()}
    )
    non_blank = {
        name: f"({is_blank_sql(name, fmt.raw_type)}) IS FALSE"
        for name, fmt in formats.items()
    }
    return parsed, {
        name: f"_read_{name} IS NULL AND {non_blank[name]}" for name in formats
    }


def unreadable_cells(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the values that ``conform_stored`` cannot parse, as ``row_no``, ``column_name`` and ``value``."""
    parsed, failure_predicates = with_parsed_columns(history, entity)
    values = (
        f"IF({predicate}, string({name}), NULL) AS {name}"
        for name, predicate in failure_predicates.items()
    )
    invalid_rows = parsed.filter(" OR ".join(failure_predicates.values())).selectExpr(
        "row_no", *values
    )
    return invalid_rows.unpivot("row_no", None, "column_name", "value").filter(
        "value IS NOT NULL"
    )


def normalize_missing(
    df: DataFrame, columns: Sequence[str] | None = None, text: str | None = None
) -> DataFrame:
    """Normalize missing numbers and strings to null, optionally filling strings with ``text`` for legacy consumers."""
    dtypes = {
        name: dtype for name, dtype in df.dtypes if columns is None or name in columns
    }
    float_exprs = {
        name: F.nanvl(quoted(name), F.lit(None))
        for name in dtypes
        if dtypes[name] in ("float", "double")
    }
    string_exprs = {
        name: clean_text(name) for name in dtypes if dtypes[name] == "string"
    }
    cleaned = df.withColumns(float_exprs | string_exprs)
    return (
        cleaned
        if text is None or not string_exprs
        else cleaned.fillna(text, list(map(quoted, string_exprs)))
    )


def widen_numerics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast integer columns to double, the type the warehouse uses to compare and store counts."""
    int_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("tinyint", "smallint", "int", "bigint")
    ]
    return df.withColumns(
        {
            name: finite_number(name)
            for name in int_columns
            if columns is None or name in columns
        }
    )
