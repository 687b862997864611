"""Graph reports on linked records: the management hierarchy, follow-on jobs and duplicate contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.entities import CONTACTS, JOBS, USERS
from hireledger.functions.rules import INVENTORY, FilterRules
from hireledger.operators.graph import find_roots, label_components, subtree_sums
from hireledger.operators.relational import semi_join_keys, filter_by_rules
from hireledger.operators.skew import salted_join
from hireledger.session import materialize

# An email or phone number shared by more contacts than this is treated as a placeholder and ignored for matching.
PLACEHOLDER_THRESHOLD = 50


def resolve_reporting_chains(users: DataFrame) -> DataFrame:
    """Find where each user's reporting chain ends: at a ``head``, at an ``unknown_manager``, or in a ``loop``."""
    return find_roots(
        users.selectExpr(f"{USERS.key} AS node", "manager_id AS parent")
    ).selectExpr(
        f"node AS {USERS.key}",
        "top AS top_user_id",
        "CAST(depth AS INT) AS depth",
        "CASE WHEN top IS NULL THEN 'loop' WHEN top_parent IS NULL THEN 'head' ELSE 'unknown_manager' END AS ending",
    )


def roll_up_team_inventory(
    users: DataFrame, jobs: DataFrame, rules: FilterRules = INVENTORY
) -> DataFrame:
    """Return each user's own open job count, plus the team size and open job count of their reporting subtree."""
    job_counts = (
        filter_by_rules(jobs, rules).groupBy(F.col("owner_id").alias(USERS.key)).count()
    )
    nodes = materialize(
        users.join(job_counts, USERS.key, "left").selectExpr(
            f"{USERS.key} AS node",
            "manager_id AS parent",
            "1L AS members",
            "coalesce(count, 0) AS jobs",
        )
    )
    team_totals = subtree_sums(nodes, ["members", "jobs"]).toDF(
        "node", "team_size", "team_open_jobs"
    )
    return team_totals.join(nodes, "node").selectExpr(
        f"node AS {USERS.key}", "team_size", "jobs AS own_open_jobs", "team_open_jobs"
    )


def group_linked_jobs(jobs: DataFrame) -> DataFrame:
    """Group jobs into connected components over undirected ``primary_job`` links, ignoring links to unknown jobs."""
    jobs = materialize(jobs.select(JOBS.key, "primary_job"))
    job_ids = jobs.select(JOBS.key)
    edges = semi_join_keys(
        jobs.dropna(), job_ids.toDF("primary_job"), "primary_job", spread_by=JOBS.key
    )
    return label_components(job_ids, edges)


def group_duplicate_contacts(
    contacts: DataFrame, placeholder_threshold: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Group contacts into connected components by shared email address or mobile number.

    Each contact is linked only to the smallest contact ID with the same match key, which avoids all-pairs edges.
    """
    key = CONTACTS.key
    phone_digits = "regexp_replace(mobile_phone, '[^0-9]', '')"
    contacts = materialize(
        contacts.selectExpr(
            key,
            "IF(contains(email, '@'), lower(trim(email)), NULL) AS mail",
            f"IF(length({phone_digits}) >= 10, {phone_digits}, NULL) AS phone",
        )
    )
    match_keys = contacts.selectExpr(
        key, "explode(array(mail, phone)) AS handle"
    ).dropna()
    shared_keys = (
        match_keys.groupBy("handle")
        .agg(F.min(key).alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, placeholder_threshold))
    )
    edges = salted_join(
        match_keys, shared_keys, "handle", "inner", spread_by=key
    ).select(key, "first_holder")
    return label_components(contacts.select(key), edges)
