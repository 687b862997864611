"""Column parsers for the value formats found in source extracts and legacy warehouse dumps.

Each parser takes a column name and returns null for a missing or malformed value, regardless of the session's
ANSI mode or time zone. They are written as SQL strings because a table needs up to eighty of them, and one
parsed expression is far cheaper to build than a tree of ``Column`` calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

_YEAR = r"(?:19|[2-9]\d)\d\d"
_DATE_END = r"(?:[ T]|\z)"
_ISO_DATE = rf"^ *{_YEAR}-\d\d?-\d\d?{_DATE_END}"
_SLASHED_DATE = rf"^ *{_YEAR}/\d\d?/\d\d?{_DATE_END}"
_MONTH_FIRST_DATE = rf"^ *\d\d?([-/])\d\d?\1{_YEAR}{_DATE_END}"
_MONTH_FIRST_PARTS = r"(?s)^ *(\d+).(\d+).(\d+).*"
_ISO_TIMESTAMP = rf"^ *{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_struct(names: Iterable[str]) -> Column:
    """Pack columns into a struct, which allows null-safe, field-by-field comparison."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def clean_text(name: str) -> Column:
    """Replace empty strings with null and leave other text unchanged."""
    column = quoted(name)
    return F.expr(f"IF({column} = '', NULL, {column})")


def finite_number(name: str) -> Column:
    """Cast a number to double, replacing NaN and infinite values with null."""
    value = f"CAST({quoted(name)} AS DOUBLE)"
    return F.expr(f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), {value}, NULL)")


def parse_money(name: str) -> Column:
    """Cast an amount to a decimal rounded half up to cents, so floating-point noise is not detected as a change."""
    return F.expr(f"try_cast({quoted(name)} AS {MONEY_TYPE})")


def parse_flag(name: str) -> Column:
    """Parse ``true``/``1`` or ``false``/``0`` as a boolean, ignoring case."""
    column = quoted(name)
    return F.expr(rf"""
        CASE
            WHEN {column} IN ('False', '0') THEN false
            WHEN {column} IN ('True', '1') THEN true
            WHEN {column} RLIKE r'(?i)^ *(?:true|false|1|0) *\z' THEN try_cast({column} AS BOOLEAN)
        END""")


def parse_date(name: str, strict: bool = False) -> Column:
    """Parse a date in ``y-m-d``, ``y/m/d``, ``m/d/y`` or ``m-d-y`` format, with a four-digit year from 1900.

    Anything after a space or ``T`` is ignored. With ``strict``, a malformed non-blank value fails the query.
    """
    column = quoted(name)
    parsed = F.expr(f"""
        try_cast(CASE
            WHEN {column} RLIKE r'{_ISO_DATE}' THEN {column}
            WHEN {column} RLIKE r'{_MONTH_FIRST_DATE}'
                THEN regexp_replace({column}, r'{_MONTH_FIRST_PARTS}', '$3-$1-$2')
            WHEN {column} RLIKE r'{_SLASHED_DATE}' THEN replace({column}, '/', '-')
        END AS DATE)""")
    if not strict:
        return parsed
    error_message = F.concat(F.lit(f"unreadable {name}: "), F.col(column))
    return F.when(
        parsed.isNull() & ~F.expr(is_blank_sql(name)), F.raise_error(error_message)
    ).otherwise(parsed)


def parse_time(name: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``TIMESTAMP_NTZ``, ignoring fractional seconds and any time zone suffix."""
    column = quoted(name)
    return F.expr(
        f"try_cast(IF({column} RLIKE r'{_ISO_TIMESTAMP}', substr(ltrim({column}), 1, 19), NULL) AS TIMESTAMP_NTZ)"
    )


def is_blank_sql(name: str, data_type: str = "string") -> str:
    """Return a SQL predicate for blank values: empty or space-only strings, or NaN numbers. Null input yields null."""
    column = quoted(name)
    return (
        f"trim({column}) = ''"
        if data_type == "string"
        else f"{column} = CAST('NaN' AS DOUBLE)"
    )
