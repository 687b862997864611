"""Helpers for epoch milliseconds, local timestamps and the daily run window.

All arithmetic uses integers or TIMESTAMP_NTZ values, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.values import quoted

LOCAL_ZONE = "America/New_York"

# The window for run date D spans from this UTC hour on D-1 (inclusive) to the same hour on D (exclusive).
CUTOFF_HOUR = 5

_HOUR_MS = 3_600_000
_DAY_MS = 24 * _HOUR_MS


def epoch_ms(day: date, hour: int = 0) -> int:
    """Convert a date and UTC hour to epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * _DAY_MS + hour * _HOUR_MS


def window_bounds(run_date: date, cut_hour: int = CUTOFF_HOUR) -> tuple[int, int]:
    """Return the start (inclusive) and end (exclusive) of a run window in epoch milliseconds."""
    end_ms = epoch_ms(run_date, cut_hour)
    return end_ms - _DAY_MS, end_ms


def _bounded_epoch_ms_sql(name: str) -> str:
    """Build SQL that nulls out epoch milliseconds outside the years 1 to 9999, where conversion could overflow."""
    column_sql = quoted(name)
    return f"IF({column_sql} >= {epoch_ms(date.min, 24)} AND {column_sql} < {epoch_ms(date.max, 24)}, {column_sql}, NULL)"


def _utc_timestamp_sql(epoch_ms_sql: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({epoch_ms_sql}) * INTERVAL '0.001' SECOND"


def _utc_date(epoch_ms_sql: str) -> Column:
    return F.expr(f"CAST({_utc_timestamp_sql(epoch_ms_sql)} AS DATE)")


def from_epoch_ms(name: str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp with millisecond precision."""
    return F.expr(_utc_timestamp_sql(_bounded_epoch_ms_sql(name)))


def epoch_ms_to_date(name: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return _utc_date(_bounded_epoch_ms_sql(name))


def local_time(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch milliseconds to a local timestamp in ``zone``, floored to the second.

    Local timestamps repeat when daylight saving time ends, so never use them to order records.
    """
    floored_ms_sql = f"{_bounded_epoch_ms_sql(name)} - pmod({quoted(name)}, 1000)"
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), F.expr(_utc_timestamp_sql(floored_ms_sql))
    )


def local_date(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch milliseconds to a local date in ``zone``."""
    return local_time(name, zone).cast("date")


def utc_time(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp in ``zone`` to UTC, resolving ambiguous times to the earlier occurrence."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), name)


def earliest_instant(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the result of ``utc_time`` in epoch milliseconds."""
    return F.timestamp_diff(
        "MILLISECOND", F.expr(_utc_timestamp_sql("0")), utc_time(name, zone)
    )


def run_date_of(name: str, cut_hour: int = CUTOFF_HOUR) -> Column:
    """Return the run date whose window contains an epoch-millisecond timestamp."""
    return _utc_date(f"{_bounded_epoch_ms_sql(name)} + {_DAY_MS - cut_hour * _HOUR_MS}")


def is_at_cutoff(name: str, cut_hour: int = CUTOFF_HOUR) -> Column:
    """Return whether an epoch-millisecond timestamp falls exactly on the start of a run window."""
    return F.expr(f"pmod({quoted(name)}, {_DAY_MS}) = {cut_hour * _HOUR_MS}")


def window_start(
    run_date_col: str, zone: str = "UTC", cut_hour: int = CUTOFF_HOUR
) -> Column:
    """Return the start of each run date's window as a timestamp in ``zone``."""
    start_sql = _utc_timestamp_sql(
        f"(unix_date({quoted(run_date_col)}) - 1L) * {_DAY_MS} + {cut_hour * _HOUR_MS}"
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.expr(start_sql))


def format_date(name: str, pattern: str | None = None) -> Column:
    """Format a date column as a string, using ISO format by default or a pattern such as ``MM_dd_yyyy``."""
    return F.date_format(name, pattern) if pattern else F.col(name).cast("string")
