"""Placement reports: fees, recruiter goal attainment, point-in-time attributes and the submittal funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities import JOBS, PLACEMENTS, USERS
from hireledger.operators.relational import exclude_soft_deleted
from hireledger.operators.timeline import join_as_of
from hireledger.operators.versions import current_versions
from hireledger.session import materialize

# Stages indicating that a candidate reached at least an offer, or at least an interview.
OFFER_STAGES = ("Offer", "Placed")
INTERVIEW_STAGES = ("Interview", *OFFER_STAGES)


def fees_by_month(
    placements: DataFrame,
    companies: DataFrame,
    fee_tiers: DataFrame,
    billing_terms: DataFrame,
) -> DataFrame:
    """Aggregate current placements, fall-offs and retained fees by billing month, client, fee tier and billing term.

    Lookups are left joins, so unmatched rows are kept with nulls. Client names are joined after aggregation.
    """
    totals = (
        exclude_soft_deleted(current_versions(placements, PLACEMENTS.key))
        .join(
            fee_tiers.selectExpr("feetier_id AS fee_tier", "feetier_tier"),
            "fee_tier",
            "left",
        )
        .join(
            billing_terms.selectExpr(
                "billing_term_id AS billing_term", "billing_term_name"
            ),
            "billing_term",
            "left",
        )
        .groupBy(
            F.trunc("billing_date", "month").alias("month"),
            "company",
            "feetier_tier",
            "billing_term_name",
        )
        .agg(
            F.expr("count(*) AS placements"),
            F.expr("count_if(falloff) AS falloffs"),
            F.expr(
                "CAST(coalesce(sum(IF(falloff, NULL, fee_amount)), 0) AS DECIMAL(28, 2)) AS kept_fees"
            ),
        )
    )
    enriched_df = totals.join(
        companies.selectExpr("company_id AS company", "name AS company_name"),
        "company",
        "left",
    )
    return enriched_df.select(*totals.columns[:4], "company_name", *totals.columns[4:])


def compute_goal_attainment(placements: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each recruiter's points per billing month with their goal as of month end."""
    monthly_points = (
        exclude_soft_deleted(current_versions(placements, PLACEMENTS.key))
        .filter(
            "falloff IS NOT TRUE AND recruiter_credit IS NOT NULL AND billing_date IS NOT NULL"
        )
        .groupBy(
            F.col("recruiter_credit").alias(USERS.key),
            F.last_day("billing_date").alias("month_end"),
        )
        .agg(
            F.expr("count(*) AS placements"),
            F.expr("coalesce(sum(recruiter_points), 0) AS points"),
        )
    )
    with_goals = join_as_of(
        materialize(monthly_points),
        users,
        USERS.key,
        ["monthly_point_goal"],
        "month_end",
        "month_end",
        "recruiter",
    )
    return with_goals.selectExpr(
        USERS.key,
        "trunc(month_end, 'month') AS month",
        "placements",
        "points",
        "recruiter.monthly_point_goal AS goal",
        "IF(recruiter.monthly_point_goal > 0, points / recruiter.monthly_point_goal, NULL) AS attainment",
    )


def join_point_in_time(
    placements: DataFrame, jobs: DataFrame, users: DataFrame
) -> DataFrame:
    """Join each current placement to its job and recruiter versions as of the placement's creation date."""
    key = PLACEMENTS.key
    current_df = materialize(
        current_versions(placements, key).selectExpr(
            key, "created_date_dt AS placed_on", "job", "recruiter_credit"
        )
    )

    def join_history(
        history: DataFrame, history_key: str, join_key: str, **columns: str
    ) -> DataFrame:
        versions = history.withColumnRenamed(history_key, join_key)
        joined_df = join_as_of(
            current_df,
            versions,
            join_key,
            list(columns.values()),
            "placed_on",
            spread_by=key,
            name="found",
        )
        return joined_df.selectExpr(
            *current_df.columns,
            *(f"found.{column} AS {alias}" for alias, column in columns.items()),
        )

    job_columns = {
        "job_row_no": "row_no",
        "job_status": "status",
        "job_owner_id": "owner_id",
        "job_fee_amount": "fee_amount",
    }
    recruiter_columns = {
        "user_row_no": "row_no",
        "recruiter_title": "title",
        "recruiter_manager_id": "manager_id",
    }
    recruiters = join_history(
        users, USERS.key, "recruiter_credit", **recruiter_columns
    ).select(key, *recruiter_columns)
    return join_history(jobs, JOBS.key, "job", **job_columns).join(recruiters, key)


def build_submittal_funnel(
    jobs: DataFrame, submittals: DataFrame, placements: DataFrame
) -> DataFrame:
    """Count each job's submittals, distinct candidates, submittals reaching interview and offer, and placements."""
    submittal_progress = submittals.groupBy(JOBS.key, "id").agg(
        F.max(F.col("stage").isin(*INTERVIEW_STAGES)).alias("interviewed"),
        F.max(F.col("stage").isin(*OFFER_STAGES)).alias("offered"),
        F.min("created_date").alias("created_date"),
    )
    stage_counts = submittal_progress.groupBy(JOBS.key).agg(
        F.expr("count(*) AS submittals"),
        F.expr("count_if(interviewed) AS interviewed"),
        F.expr("count_if(offered) AS offered"),
        F.expr("min(created_date) AS first_submittal_date"),
    )
    candidate_counts = submittals.groupBy(JOBS.key).agg(
        F.expr("count(DISTINCT candidate) AS candidates")
    )
    placement_counts = (
        exclude_soft_deleted(placements)
        .groupBy(F.col("job").alias(JOBS.key))
        .agg(F.expr("count(*) AS placements"))
    )
    return (
        jobs.join(stage_counts, JOBS.key, "left")
        .join(candidate_counts, JOBS.key, "left")
        .join(placement_counts, JOBS.key, "left")
        .select(
            JOBS.key,
            "submittals",
            "candidates",
            "interviewed",
            "offered",
            "first_submittal_date",
            "placements",
        )
        .fillna(0)
    )
