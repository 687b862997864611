"""Tests that skew-aware joins and windows match their standard equivalents and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hireledger.operators.skew import (
    lookup_join,
    split_by_skew,
    salted_join,
    with_previous,
    with_running_max,
)
from hireledger.session import GROUP_ROWS_CONF
from tests.builders import make_df
from tests.compare import assert_same_rows

KEYS = ["hot"] * 6 + [None, None, "a", "b", "c", "d"]


def create_skewed_df(session, column_name, num_rows, seed):
    rng = random.Random(seed)
    return make_df(
        session,
        [(i, rng.choice(KEYS + [column_name])) for i in range(num_rows)],
        f"{column_name} int, id string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(strained, how):
    left_df = create_skewed_df(strained, "child", 200, seed=1)
    right_df = create_skewed_df(strained, "parent", 9, seed=2)
    joined_df = salted_join(left_df, right_df, "id", how, spread_by="child")
    assert joined_df.columns[:2] == left_df.columns
    assert_same_rows(
        joined_df, left_df.join(right_df, "id", how).select(*joined_df.columns)
    )


def test_salted_join_handles_skew_on_both_sides(strained):
    left_df = create_skewed_df(strained, "child", 60, seed=3)
    right_df = create_skewed_df(strained, "parent", 40, seed=4)
    joined_df = salted_join(
        left_df,
        right_df,
        "id",
        "inner",
        "child",
        right_spread_by="parent",
        where=F.expr("child > parent"),
    )
    assert_same_rows(
        joined_df,
        left_df.join(right_df, "id")
        .filter("child > parent")
        .select(*joined_df.columns),
    )


def test_split_by_skew_detects_null_hot_key(strained):
    skewed_rows = [("hot",), (None,)] * 3
    non_skewed_df, skewed_df = split_by_skew(
        make_df(strained, [("a",), *skewed_rows], "id string"), "id"
    )
    assert_same_rows(non_skewed_df, [("a",)])
    assert_same_rows(skewed_df, skewed_rows)


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full", "id")


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_CONF, "200")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    children_df = session.range(60_000).selectExpr(
        "id AS child", f"IF(id % 3 = 0, {hot_key}, id div 5) AS id"
    )
    joined_df = salted_join(
        children_df,
        session.range(12_000).selectExpr("id", "id AS parent"),
        "id",
        "left",
        "child",
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("parent"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_sizes) == 60_000
    assert max(partition.rows for partition in partition_sizes) < 60_000 / 8


def test_aqe_splits_skewed_lookup_join_against_aggregate(strained, capsys):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    df = session.range(60_000, numPartitions=8).selectExpr(
        "id AS child", "IF(id % 3 > 0, 7, id) AS id"
    )
    joined_df = (
        lookup_join(df, df.groupBy("id").count(), "id")
        .groupBy("id")
        .agg(F.max("count"), F.max("child"))
    )
    assert max(row[1] for row in joined_df.collect()) == 40_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_blockwise_windows_match_standard_windows(strained):
    rng = random.Random(5)
    numbers = rng.sample(range(-200, 200), 360)
    rows = [
        (
            rng.choice("aaaaaab"),
            rng.choice([None, 1, 1, 1, 2]),
            n,
            rng.choice([None, n % 97]),
        )
        for n in numbers
    ]
    rows += [
        ("small", 1, 5, 1),
        ("small", 1, 900, 2),
        (None, 1, 1, 3),
        (None, 2, 1, None),
    ]
    session = strained.newSession()
    session.conf.set(GROUP_ROWS_CONF, "16")
    df = make_df(session, rows, "id string, day int, n int, value int")
    order_columns = ["day", "n"]
    window_spec = Window.partitionBy("id").orderBy(*order_columns)
    for blockwise_fn, window_fn in ((with_previous, F.lag), (with_running_max, F.max)):
        expected_df = df.withColumn("result", window_fn("value").over(window_spec))
        assert_same_rows(
            blockwise_fn(df, "id", order_columns, F.col("value"), "result").select(
                *expected_df.columns
            ),
            expected_df,
        )
