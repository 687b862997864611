"""Parse log lines into entries and runs.

An entry is a line ``LEVEL yyyy-MM-dd HH:mm:ss,SSS message``; any other line continues the preceding entry.
Lines may arrive duplicated or out of order, and the data may be skewed towards one file, so files are scanned
in blocks of lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.operators.skew import with_running_max

PROBLEM_LEVELS = ("WARNING", "ERROR", "CRITICAL")
LEVELS = ("DEBUG", "INFO", *PROBLEM_LEVELS)

# The loaders' start and end messages, and the misspelled keyword that identifies their one benign warning.
RUN_START = "Starting Script."
RUN_END = "Run finished."
SUPPRESSED_KEYWORD = "Atribute"

_ENTRY_PATTERN = (
    rf"^(?:{'|'.join(LEVELS)}) (\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d,\d{{3}})(?: |\z)"
)
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")


def in_log_file(recursive: bool = False) -> Column:
    """Return a predicate for lines from ``.log`` files, excluding subdirectories unless ``recursive`` is set."""
    is_log = F.col("file_path").endswith(".log")
    return is_log if recursive else is_log & ~F.col("file_path").contains("/")


def mentions_warning(suppressed_keyword: str = SUPPRESSED_KEYWORD) -> Column:
    """Return a predicate for lines that contain ``WARNING`` anywhere but not the suppressed keyword."""
    return F.col("line").contains("WARNING") & ~F.col("line").contains(
        suppressed_keyword
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``level`` and ``message``, which are null on lines that are not entries."""
    timestamp_sql = f"replace(regexp_extract(line, r'{_ENTRY_PATTERN}'), ',', '.')"
    return (
        lines.withColumn(
            "logged_at",
            F.expr(f"try_cast(nullif({timestamp_sql}, '') AS TIMESTAMP_NTZ)"),
        )
        .withColumn(
            "level",
            F.expr("IF(logged_at IS NULL, NULL, substring_index(line, ' ', 1))"),
        )
        .withColumn(
            "message", F.expr(f"substr(line, length(level) + {_TIMESTAMP_LENGTH + 3})")
        )
    )


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Split each file into runs at start messages and return each run's length, warning and error counts, and outcome."""
    flagged_lines = (
        parse_entries(lines)
        .selectExpr(
            "file_path",
            "line_no",
            "logged_at",
            "level",
            f"message <=> '{RUN_START}' AS starts",
            f"message <=> '{RUN_END}' AS ends",
        )
        .distinct()
    )
    return (
        with_running_max(
            flagged_lines,
            "file_path",
            ["line_no"],
            F.expr("IF(starts, line_no, NULL)"),
            "first_line_no",
        )
        .filter("first_line_no IS NOT NULL")
        .groupBy("file_path", "first_line_no")
        .agg(
            F.expr("min_by(logged_at, line_no) AS started_at"),
            F.expr(
                "max_by(logged_at, IF(logged_at IS NULL, NULL, line_no)) AS last_entry_at"
            ),
            F.expr("count(*) AS line_count"),
            F.expr("count_if(level = 'WARNING') AS warnings"),
            F.expr("count_if(level IN ('ERROR', 'CRITICAL')) AS errors"),
            F.expr("max(ends) AS finished"),
        )
    )


def find_missed_runs(lines: DataFrame, end_date: date) -> DataFrame:
    """Return the date ranges in which no loader run started, from each file's first run through ``end_date``."""
    run_starts = parse_entries(lines.filter(F.col("line").endswith(RUN_START))).filter(
        F.col("message") == RUN_START
    )
    run_dates = run_starts.selectExpr(
        "file_path", "CAST(logged_at AS DATE) AS day"
    ).distinct()
    next_run_date = F.lead("day").over(Window.partitionBy("file_path").orderBy("day"))
    return (
        run_dates.select(
            "file_path",
            F.date_add("day", 1).alias("first_day"),
            F.least(F.date_sub(next_run_date, 1), F.lit(end_date)).alias("last_day"),
        )
        .filter("first_day <= last_day")
        .withColumn("days", F.datediff("last_day", "first_day") + 1)
    )


def extract_problem_entries(
    lines: DataFrame, suppressed_keyword: str = SUPPRESSED_KEYWORD
) -> DataFrame:
    """Return the warnings and errors in the ``.log`` files, with their continuation lines as ``detail``.

    Other entries only mark where a detail ends, so their text is dropped before the shuffle.
    """
    is_problem = F.col("level").isin(*PROBLEM_LEVELS) & ~F.col("line").contains(
        suppressed_keyword
    )
    flagged_lines = (
        parse_entries(lines.filter(in_log_file(recursive=True)))
        .withColumn("is_problem", is_problem)
        .selectExpr(
            "file_path",
            "line_no",
            "IF(level IS NULL, NULL, struct(line_no, is_problem)) AS heading",
            "IF(is_problem, struct(level, logged_at, message), NULL) AS problem",
            "IF(level IS NULL, struct(line_no, line), NULL) AS continuation",
        )
        .distinct()
    )
    return (
        with_running_max(
            flagged_lines, "file_path", ["line_no"], F.col("heading"), "entry"
        )
        .filter("entry.is_problem")
        .groupBy("file_path", "entry.line_no")
        .agg(
            F.expr("max(problem) AS problem"),
            F.expr("sort_array(collect_list(continuation)).line AS rest"),
        )
        .withColumn(
            "detail", F.expr("IF(size(rest) > 0, array_join(rest, chr(10)), NULL)")
        )
        .select("file_path", "line_no", "problem.*", "detail")
    )
