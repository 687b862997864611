"""Entry points for the approximate aggregations and prediction models, run against one data folder."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hireledger.entities import JOBS, PLACEMENTS, SUBMITTALS
from hireledger.functions.rules import INVENTORY
from hireledger.operators.extracts import deduplicate_submittals
from hireledger.operators.relational import exclude_soft_deleted
from hireledger.plans.defaults import FIRST_LOAD, LAST_STORED_DAY
from hireledger.plans.models import predictions, sketches
from hireledger.sources.landing import Data, open_data

TRAINING_CUTOFF = date(2025, 1, 1)


def approx_candidate_reach(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct candidates submitted to each client, per year and overall."""
    return sketches.estimate_candidate_reach(
        open_data(spark, data).submittals("company_name", "candidate", "created_date")
    )


def approx_stage_days_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the median and tail percentiles of the days that submittals spend in each stage."""
    return sketches.estimate_stage_day_quantiles(
        deduplicate_submittals(open_data(spark, data).extract(SUBMITTALS))
    )


def approx_changed_jobs_rolling(
    spark: SparkSession,
    data: Data,
    first_day: date = FIRST_LOAD,
    last_day: date = LAST_STORED_DAY,
    days: int = 30,
) -> DataFrame:
    """Estimate, for each day, the number of distinct jobs with a new version in the trailing ``days`` days."""
    history = open_data(spark, data).history(JOBS, JOBS.key)
    rolling_counts = sketches.estimate_rolling_changed_keys(
        history, JOBS.key, first_day, last_day, days
    )
    return rolling_counts.withColumnRenamed("changed_keys", "changed_jobs")


def placement_falloff_model(
    spark: SparkSession, data: Data, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the fall-off probability of newer placements with a model trained on those before ``cutoff``."""
    columns = (
        "is_deleted",
        "created_date_dt",
        "falloff",
        *predictions.FALLOFF_INPUT_COLUMNS,
    )
    return predictions.score_falloff(
        exclude_soft_deleted(open_data(spark, data).source(PLACEMENTS, *columns)),
        cutoff,
    )


def days_to_close_model(
    spark: SparkSession, data: Data, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to close for newer and still-open jobs with a model trained on jobs closed before ``cutoff``."""
    columns = (
        "is_deleted",
        "open_date",
        "closed_date",
        "salary_low",
        *predictions.JOB_CATEGORIES,
    )
    return predictions.predict_days_to_close(
        exclude_soft_deleted(open_data(spark, data).source(JOBS, *columns)), cutoff
    )


def open_inventory_forecast(
    spark: SparkSession,
    data: Data,
    last_known: date = LAST_STORED_DAY - timedelta(28),
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast open inventory per line of business (four weeks ahead by default), alongside historical actuals."""
    history = open_data(spark, data).history(JOBS, *INVENTORY.columns)
    return predictions.forecast_inventory(history, FIRST_LOAD, last_known, days_ahead)
