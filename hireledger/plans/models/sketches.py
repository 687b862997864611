"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every distinct value."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.timeline import build_calendar

# 2**14 HyperLogLog registers have a standard error of 0.8% and take at most 16 KB.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_candidate_reach(submittals: DataFrame) -> DataFrame:
    """Estimate distinct candidates per client and year, merging the yearly sketches for the ``all`` period."""
    yearly_sketches = (
        submittals.dropna(subset=["company_name", "candidate", "created_date"])
        .groupBy("company_name", F.year("created_date").alias("year"))
        .agg(F.hll_sketch_agg("candidate", _HLL_PRECISION).alias("sketch"))
    )
    return (
        yearly_sketches.selectExpr(
            "company_name", "sketch", "explode(array(string(year), 'all')) AS period"
        )
        .groupBy("company_name", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS candidates"))
    )


def estimate_stage_day_quantiles(submittals: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the days that submittals spend in each stage."""
    quantiles = F.percentile_approx(
        "number_of_days_in_stage", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        submittals.dropna(subset=["stage", "number_of_days_in_stage"])
        .groupBy("stage")
        .agg(F.count("*").alias("n"), quantiles.alias("days"))
        .selectExpr("stage", "n", "days[0] AS p50", "days[1] AS p90", "days[2] AS p99")
    )


def estimate_rolling_changed_keys(
    history: DataFrame, key: str, first_day: date, last_day: date, days: int
) -> DataFrame:
    """For each day, count new ``versions`` and estimate distinct ``changed_keys`` over the trailing ``days`` days.

    History is pre-aggregated to one sketch per day, so only the sketches are replicated across rolling windows.
    """
    daily_sketches = (
        history.filter(
            F.col("effective_date").between(
                F.date_sub(F.lit(first_day), days - 1), last_day
            )
        )
        .groupBy("effective_date")
        .agg(
            F.count("*").alias("versions"),
            F.hll_sketch_agg(F.xxhash64(key), _HLL_PRECISION).alias("sketch"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn("age", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(F.date_add("effective_date", "age").alias("day"))
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS changed_keys"),
        )
    )
    return (
        build_calendar(history.sparkSession, first_day, last_day)
        .join(rolling_counts, "day", "left")
        .fillna(0)
    )
