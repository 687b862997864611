"""Joins and window operations that stay balanced under data skew.

Adaptive query execution (AQE) does not split a skewed join whose other side comes directly from an aggregate,
and it never splits a window partition. Both are common when processing history, so they are split here.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.session import group_rows

# Caps the broadcast list of skewed keys. Any key beyond the cap holds under 1/10,000 of the rows, and is
# joined unsalted like a non-skewed key.
MAX_SKEWED_KEYS = 10_000
MAX_SALT_BUCKETS = 8_192


def _join_condition(on: Sequence[str], prefix: str) -> Column:
    return F.expr(" AND ".join(f"`{name}` = `{prefix}{name}`" for name in on))


def _find_skewed_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, as ``_hot_*``, and their salt bucket counts, as ``_shares``."""
    rows_per_task = group_rows(df.sparkSession)
    return F.broadcast(
        df.groupBy(*on)
        .agg(
            F.expr(
                f"CAST(least(ceil(count(*) / {rows_per_task}), {MAX_SALT_BUCKETS}) AS INT) AS _shares"
            )
        )
        .filter("_shares > 1")
        .orderBy(F.desc("_shares"), *on)
        .limit(MAX_SKEWED_KEYS)
        .toDF(*(f"_hot_{name}" for name in on), "_shares")
    )


def split_by_skew(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-skewed, skewed) by whether their key fits in one task. Null counts as a key."""
    skewed_keys = _find_skewed_keys(df, [key])
    is_skewed = F.expr(f"`{key}` <=> `_hot_{key}`")
    return df.join(skewed_keys, is_skewed, "left_anti"), df.join(
        skewed_keys, is_skewed, "left_semi"
    )


def _salt_and_replicate(
    skewed_side: DataFrame,
    other_side: DataFrame,
    on: Sequence[str],
    spread_by: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each skewed key's rows into buckets, and replicate the other side's matching rows to every bucket."""
    skewed_keys = _find_skewed_keys(skewed_side, on)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = df.join(skewed_keys, _join_condition(on, "_hot_"), "left")
        return with_bucket_counts.withColumn(salt_column, F.expr(salt_expr)).drop(
            *skewed_keys.columns
        )

    # Rows with a null join key never match, so they can go in any bucket.
    is_null_key = " OR ".join(f"`{name}` IS NULL" for name in on)
    return (
        add_salt(
            skewed_side,
            f"pmod(hash(`{spread_by}`), IF({is_null_key}, {MAX_SALT_BUCKETS}, coalesce(_shares, 1)))",
        ),
        add_salt(other_side, "explode(sequence(0, coalesce(_shares, 1) - 1))"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    spread_by: str,
    *,
    right_spread_by: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the keys that are skewed in ``left``. Other keys are not replicated.

    ``spread_by`` names a column that distinguishes rows within a key. The salt is a hash of it rather than a
    random value, so task retries are deterministic. For an inner join with skew on both sides, also pass
    ``right_spread_by``. ``where`` is an additional join condition. AQE decides whether to broadcast ``right``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_spread_by and how != "inner"
    ):
        raise ValueError(f"copying rows would change the result of a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = _salt_and_replicate(left, right, join_keys, spread_by, "_left_share")
    join_keys.append("_left_share")
    if right_spread_by:
        right, left = _salt_and_replicate(
            right, left, join_keys, right_spread_by, "_right_share"
        )
        join_keys.append("_right_share")
    right_aliases = {name: f"_other_{name}" for name in join_keys}
    condition = reduce(
        operator.and_,
        [] if where is None else [where],
        _join_condition(join_keys, "_other_"),
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    return joined.drop(*right_aliases.values(), "_left_share", "_right_share")


def lookup_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, letting AQE split skewed partitions.

    No extra pass is needed to find skewed keys, which suits joins that run repeatedly. Also joining on the key's
    hash forces a separate shuffle even after an aggregate, and stops downstream steps from reusing the join's
    partitioning. Reusing either partitioning would disable Spark's skew join optimization.
    """
    condition = F.expr(
        f"`{on}` = _looked_up AND xxhash64(`{on}`) = xxhash64(_looked_up)"
    )
    lookup = right.withColumn(
        "_looked_up", F.col(on).cast(left.schema[on].dataType)
    ).drop(on)
    return left.join(lookup, condition, how).drop("_looked_up")


def _with_block(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Split each key's rows into consecutive blocks of bounded size, by ranges of the last order column."""
    block_index = F.expr(f"`{order[-1]}` div {group_rows(df.sparkSession)}")
    return df.withColumn("_block", block_index), [*order[:-1], "_block"]


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``lag(value)`` over each key's rows as ``name``, without shuffling a skewed key to a single task.

    The last ``order`` column must be an integer that is unique within a key. Only skewed keys incur the second
    shuffle that splitting requires. If ``partitions`` is given, the other keys are repartitioned into exactly
    that many partitions.
    """
    non_skewed, skewed = split_by_skew(df, key)
    if partitions:
        non_skewed = non_skewed.repartition(partitions, key)
    key_window = Window.partitionBy(key).orderBy(*order)
    lagged = non_skewed.withColumn(name, F.lag(value).over(key_window))
    return lagged.unionByName(_lag_in_blocks(skewed, key, order, value, name))


def _lag_in_blocks(
    df: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute the lag within each block, then across boundaries using only each block's first and last row."""
    with_blocks, block_columns = _with_block(df, order)
    block_window = Window.partitionBy(key, *block_columns).orderBy(order[-1])
    is_interior = (
        F.lag(order[-1]).over(block_window).isNotNull()
        & F.lead(order[-1]).over(block_window).isNotNull()
    )
    lagged = with_blocks.withColumns(
        {
            name: F.lag(value).over(block_window),
            "_inner_block": F.when(is_interior, F.struct(*block_columns)),
        }
    )
    boundary_window = Window.partitionBy(key, "_inner_block").orderBy(*order)
    boundary_lag = F.lag(value).over(boundary_window)
    crosses_boundary = F.lag(F.struct(*block_columns)).over(
        boundary_window
    ) != F.struct(*block_columns)
    return lagged.withColumn(
        name, F.when(crosses_boundary, boundary_lag).otherwise(F.col(name))
    ).drop("_block", "_inner_block")


def with_running_max(
    df: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key, without shuffling an entire key to a single task.

    The last ``order`` column must be an integer that is unique within a key. Each block computes its own
    running maximum, seeded with the maximum of the preceding blocks.
    """
    with_blocks, block_columns = _with_block(df, order)
    # Joining on a struct is null-safe, so blocks still match when the key or an order column is null.
    with_blocks = with_blocks.withColumn("_block", F.struct(key, *block_columns))
    prefix_window = (
        Window.partitionBy(f"_block.{key}")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_max = (
        with_blocks.groupBy("_block")
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(prefix_window))
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(order[-1])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.join(prefix_max, "_block")
        .withColumn(name, F.greatest(F.max(value).over(running_window), "_carried"))
        .drop("_block", "_carried")
    )
