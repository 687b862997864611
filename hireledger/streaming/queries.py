"""Streaming queries that process all available input from a data directory into a trial warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireledger.entities import CONTACTS, JOBS, PLACEMENTS, SUBMITTALS
from hireledger.plans.defaults import RUN_DATE, select_listing_columns
from hireledger.plans.reports.inventory import OPEN_INVENTORY
from hireledger.sources.landing import Data
from hireledger.sources.warehouse import trial
from hireledger.streaming import counts, loads


def stream_job_history(
    spark: SparkSession, data: Data, full_extract: date = RUN_DATE
) -> DataFrame:
    """Stream all landed job extracts into the history table and return the result."""
    source, target = trial(spark, data, JOBS)
    loads.incremental_load(source.stream(JOBS), JOBS, target, full_extract)
    return select_listing_columns(target.history(JOBS).read(), JOBS)


def stream_contact_upsert(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest row per contact, upserted from a change stream with late and duplicate rows."""
    source, target = trial(spark, data)
    loads.stream_upserts(source.stream(CONTACTS), CONTACTS, target)
    return target.table(CONTACTS.name).read().drop(*loads.UPDATE_ORDER)


def stream_submittal_pages(spark: SparkSession, data: Data) -> DataFrame:
    """Append deduplicated records from streamed response pages and return the submittals table."""
    source, target = trial(spark, data)
    loads.stream_submittals(source.stream(SUBMITTALS), target)
    return target.table(SUBMITTALS.name).read()


def stream_change_counts(
    spark: SparkSession, data: Data, full_extract: date = RUN_DATE
) -> DataFrame:
    """Return total and late-arriving placement update counts per daily window."""
    source, target = trial(spark, data)
    counts.stream_update_counts(
        source.stream(PLACEMENTS), PLACEMENTS, target, full_extract
    )
    return target.table("placements_saves").read()


def stream_open_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Return the daily open inventory series computed from streamed job extracts."""
    source, target = trial(spark, data)
    counts.stream_inventory(source.stream(JOBS), target)
    return target.table(OPEN_INVENTORY).read()


def stream_log_warnings(spark: SparkSession, data: Data) -> DataFrame:
    """Return warning counts per log file and day computed from streamed log lines."""
    source, target = trial(spark, data)
    counts.stream_warning_counts(source.log_stream(), target)
    return target.table(counts.LOG_WARNINGS).read()
