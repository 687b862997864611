"""Mine templates from log messages to distinguish new types of warning from known ones."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.operators.relational import semi_join_keys
from hireledger.plans.logs.entries import PROBLEM_LEVELS, parse_entries
from hireledger.session import materialize

WILDCARD = "<*>"

# Values that are always treated as variables: quoted text and any token containing a digit.
_VARIABLE_PATTERN = r'"[^"]*+"|(?<!\S)[^\s\d"]*+\d\S*+'


def _mask_variables(message_col: str) -> Column:
    """Normalize whitespace and mask consecutive variables with one wildcard, so lists of any length match."""
    masked = F.regexp_replace(
        F.regexp_replace(message_col, _VARIABLE_PATTERN, WILDCARD), r"\s+", " "
    )
    return F.regexp_replace(F.trim(masked), r"<\*>(?: <\*>)++", WILDCARD)


def _find_variable_positions(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Return each pattern's ``positions`` where at least ``min_variants`` known patterns share the same context.

    A token's context is a hash of the log level and the pattern without that token. This takes one XOR per token,
    so the cost is linear in message length, and patterns are matched by aggregation rather than pairwise comparison.
    """
    hashed = patterns.withColumn(
        "words", F.expr("transform(split(shape, ' '), (word, i) -> xxhash64(i, word))")
    )
    # Patterns with only one or two tokens have too little context to identify a variable.
    token_contexts = (
        hashed.filter("size(words) > 2")
        .withColumn(
            "whole", F.expr("aggregate(words, 0L, (whole, word) -> whole ^ word)")
        )
        .selectExpr(
            "shape_id",
            "level",
            "is_known",
            "whole",
            "posexplode(words) AS (position, word)",
        )
        .selectExpr(
            "shape_id",
            "is_known",
            "position",
            "xxhash64(level, position, whole ^ word) AS context",
        )
    )
    variable_contexts = (
        token_contexts.filter("is_known")
        .groupBy("context")
        .count()
        .filter(F.col("count") >= min_variants)
    )
    variable_tokens = semi_join_keys(
        token_contexts, variable_contexts, "context", spread_by="shape_id"
    )
    return variable_tokens.groupBy("shape_id").agg(
        F.collect_list("position").alias("positions")
    )


def mine_message_templates(
    lines: DataFrame, new_since: date, min_variants: int = 3
) -> DataFrame:
    """Return one row per log level and template, with its entry count, first and last timestamps, and an example.

    Numbers, IDs and quoted text are masked first. A remaining token becomes a wildcard if ``min_variants`` messages
    of the same level, all seen before ``new_since``, differ only in that token. New messages therefore cannot create
    the wildcards that would hide them. ``is_new`` flags warning and error templates not seen before that date.
    """
    patterns = materialize(
        parse_entries(lines.distinct())
        .filter("level IS NOT NULL")
        .groupBy("level", _mask_variables("message").alias("shape"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("min(struct(logged_at, message)) AS first"),
            F.expr("max(logged_at) AS last_seen"),
        )
        .withColumn("shape_id", F.md5(F.concat_ws(" ", "level", "shape")))
        .withColumn("is_known", F.to_date("first.logged_at") < new_since)
    )
    variable_positions = _find_variable_positions(patterns, min_variants)
    tokens_sql = f"transform(split(shape, ' '), (word, i) -> IF(array_contains(positions, i), '{WILDCARD}', word))"
    return (
        patterns.join(variable_positions, "shape_id", "left")
        .groupBy("level", F.expr(f"array_join({tokens_sql}, ' ') AS template"))
        .agg(
            F.expr("sum(entries) AS entries"),
            F.expr("min(first) AS first"),
            F.expr("max(last_seen) AS last_seen"),
        )
        .selectExpr(
            "level",
            "template",
            "entries",
            "first.logged_at AS first_seen",
            "last_seen",
            "first.message AS example",
        )
        .withColumn(
            "is_new",
            F.col("level").isin(*PROBLEM_LEVELS)
            & (F.to_date("first_seen") >= new_since),
        )
    )
