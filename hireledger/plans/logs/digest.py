"""Build the daily alert: warnings and row count mismatches, or an all-clear. The caller is responsible for sending it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.plans.logs.entries import (
    SUPPRESSED_KEYWORD,
    in_log_file,
    mentions_warning,
)
from hireledger.session import materialize, observe
from hireledger.sources.logs import read_log_lines
from hireledger.sources.warehouse import Warehouse

WARNING_DIGEST = "warning_digest"
ALERTS = "alerts"

# Alert message templates.
ALERT_SUBJECT = "WARNING messages in logs found {day}"
ALL_CLEAR_SUBJECT = "Normal performance for scripts {day}"
ALL_CLEAR_BODY = "No warning messages found in logs for today."


def scan_warnings(
    lines: DataFrame,
    day: date,
    suppressed_keyword: str = SUPPRESSED_KEYWORD,
    recursive: bool = False,
) -> DataFrame:
    """Return the distinct lines of ``.log`` files that contain both ``WARNING`` and the given date."""
    warnings = lines.filter(
        in_log_file(recursive)
        & mentions_warning(suppressed_keyword)
        & F.col("line").contains(str(day))
    )
    return warnings.select("file_path", "line_no", "line").distinct()


def read_logged_warnings(
    target: Warehouse, logs: str, day: date, recursive: bool = False
) -> DataFrame:
    """Run ``scan_warnings`` on a log directory or a table of shipped log lines."""
    return scan_warnings(
        read_log_lines(target.spark, logs, recursive, suffix=".log"),
        day,
        recursive=recursive,
    )


def _build_notification(
    findings: DataFrame, day: date, **all_clear_columns: Column
) -> DataFrame:
    """Add ``subject`` and ``warning_count`` to the findings, or return a single all-clear row if there are none."""
    findings, observation = observe(findings, count=F.expr("count(*)"))
    findings = materialize(findings)
    count = observation.get["count"]
    if not count:
        all_clear_row = (
            findings.sparkSession.range(1, numPartitions=1)
            .withColumns(all_clear_columns)
            .drop("id")
        )
        findings = findings.unionByName(all_clear_row, allowMissingColumns=True)
    subject = (ALERT_SUBJECT if count else ALL_CLEAR_SUBJECT).format(day=day)
    return findings.withColumns(
        {"warning_count": F.lit(count).cast("long"), "subject": F.lit(subject)}
    )


def warning_digest(
    warnings: DataFrame, day: date, extra_warnings: Sequence[str] = ()
) -> DataFrame:
    """Return one row per alert line to avoid truncation, or a single all-clear row if there are no warnings.

    ``extra_warnings`` are additional messages that do not come from a log file.
    """
    lines = warnings.selectExpr(
        "file_path", "line_no", "concat(file_path, ': ', line) AS body_line"
    )
    if extra_warnings:
        extra_lines = warnings.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(extra_warnings))).alias("body_line")
        )
        lines = lines.unionByName(extra_lines, allowMissingColumns=True)
    digest = _build_notification(lines, day, body_line=F.lit(ALL_CLEAR_BODY))
    return digest.select(
        "file_path", "line_no", "subject", "warning_count", "body_line"
    )


def store_digest(
    warnings: DataFrame,
    target: Warehouse,
    day: date,
    extra_warnings: Sequence[str] = (),
) -> None:
    """Overwrite ``warning_digest`` with the day's digest: extra warnings first, then logged ones by file and line."""
    target.table(WARNING_DIGEST).replace(
        warning_digest(warnings, day, extra_warnings).orderBy("file_path", "line_no")
    )


def write_warning_digest(
    logs: str, target: Warehouse, day: date, recursive: bool = False
) -> None:
    """Scan a log directory for the given day's warnings and write their digest."""
    store_digest(read_logged_warnings(target, logs, day, recursive), target, day)


def store_alert(
    warnings: DataFrame, mismatches: DataFrame, target: Warehouse, day: date
) -> None:
    """Write the day's findings to ``alerts``: one row per logged warning and per table with a row count mismatch.

    A day without findings gets one row whose ``origin`` is "none". A rerun overwrites only its own date partition.
    """
    mismatch_findings = mismatches.selectExpr(
        "table_name AS origin", "0L AS line_no", "larger_side", "gap"
    )
    findings = warnings.withColumnRenamed("file_path", "origin").unionByName(
        mismatch_findings, allowMissingColumns=True
    )
    alert = _build_notification(findings, day, origin=F.lit("none"), line_no=F.lit(0))
    alerts_table = target.table(ALERTS)
    alerts_table.replace(
        alert.select(F.lit(day).alias("run_date"), "*"),
        str(day),
        keep=alerts_table.parts.keys() - {str(day)},
    )
