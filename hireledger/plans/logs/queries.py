"""Log reports over the shipped log lines in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireledger.plans.defaults import RUN_DATE
from hireledger.plans.logs import entries, templates
from hireledger.sources.landing import Data, open_data


def log_run_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return the length, warning and error counts, and outcome of each loader run."""
    return entries.summarize_runs(open_data(spark, data).log_lines())


def log_missed_runs(
    spark: SparkSession, data: Data, end_date: date = RUN_DATE
) -> DataFrame:
    """Return the date ranges in which a loader never started. Changes from those days are missing until a resync."""
    return entries.find_missed_runs(open_data(spark, data).log_lines(), end_date)


def log_problem_entries(spark: SparkSession, data: Data) -> DataFrame:
    """Return the warnings and errors across all directories and dates, with their stack traces."""
    return entries.extract_problem_entries(open_data(spark, data).log_lines())


def log_message_templates(
    spark: SparkSession, data: Data, new_since: date = RUN_DATE
) -> DataFrame:
    """Return the log message templates, flagging previously unseen warnings and errors."""
    return templates.mine_message_templates(
        open_data(spark, data).log_lines(), new_since
    )
