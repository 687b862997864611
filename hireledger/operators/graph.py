"""Traverse graphs of arbitrary depth in a number of iterations that is logarithmic in the depth.

Each iteration keeps one row per node or edge, so long chains and large components never expand into all pairs.
Each also ends in a checkpoint that replaces the previous one, so losing an executor costs at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.relational import union_batches
from hireledger.operators.skew import lookup_join, salted_join
from hireledger.session import drop_materialized, materialize, observe


def _checkpoint_state(state: DataFrame, *old_checkpoints: DataFrame) -> DataFrame:
    """Materialize the next state, then drop the checkpoints it was derived from."""
    checkpoint = materialize(state)
    drop_materialized(*old_checkpoints)
    return checkpoint


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` until it is null or unknown.

    Returns ``node``, its root (``top``), ``depth`` and ``top_parent``. The last three are null for nodes in or
    below a cycle. Pointer jumping doubles the distance covered per iteration, and resolved nodes skip the lookup.
    """
    state = materialize(
        nodes.selectExpr(
            "node",
            "node AS top",
            "0L AS depth",
            "parent AS ahead",
            "parent IS NULL AS done",
        )
    )
    while True:
        ancestors = state.selectExpr(
            "node AS ahead", "struct(top, depth, ahead, done) AS onward"
        )
        updated = lookup_join(
            state.filter("NOT done"), ancestors, "ahead", "left"
        ).selectExpr(
            "node",
            "coalesce(onward.top, top) AS top",
            "depth + coalesce(onward.depth + 1, 0) AS depth",
            "IF(onward IS NULL, ahead, onward.ahead) AS ahead",
            "coalesce(onward.done, true) AS done",
            "true AS moved",
        )
        next_state, metrics = observe(
            updated.unionByName(state.filter("done").withColumn("moved", F.lit(False))),
            arrived=F.expr("count_if(moved AND done)"),
            waiting=F.expr("count_if(NOT done)"),
        )
        state = _checkpoint_state(next_state, state)
        # Depths are contiguous, so if this iteration resolved no nodes, all remaining nodes lead into cycles.
        if not (metrics.get["arrived"] and metrics.get["waiting"]):
            return state.selectExpr(
                "node",
                "IF(done, top, NULL) AS top",
                "IF(done, depth, NULL) AS depth",
                "IF(done, ahead, NULL) AS top_parent",
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step increases the edge count.
    """
    pairs = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    pairs = materialize(pairs.distinct())
    while True:
        min_neighbours = _min_neighbours(pairs).withColumnRenamed("high", "low")
        large_star = materialize(
            lookup_join(pairs, min_neighbours, "low", "left").selectExpr(
                "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
            )
        )
        small_star = lookup_join(
            large_star, _min_neighbours(large_star), "high"
        ).selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        next_pairs, metrics = observe(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        pairs = _checkpoint_state(next_pairs.drop("moved"), pairs, large_star)
        if not metrics.get["moved"]:
            return pairs.toDF("node", "root")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each id in the single-column ``nodes`` with its component's ``group_id`` (minimum id) and ``group_size``."""
    (key,) = nodes.columns
    members = connected_components(edges).toDF(key, "group_id")
    sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    labelled = nodes.join(members, key, "left").withColumn(
        "group_id", F.coalesce("group_id", key)
    )
    return salted_join(labelled, sizes, "group_id", "left", spread_by=key).fillna(
        {"group_size": 1}
    )


def subtree_sums(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Total ``sum_columns`` over each ``node`` and its descendants via ``parent``, counting each node once.

    In iteration k, every node propagates its partial sums to the ancestor 2**k levels up, doubling the depth
    covered. Only nodes in a cycle keep receiving sums indefinitely. Each of them is reachable from every node
    that leads into the cycle, so it is assigned the total over all of those nodes.
    """
    state = materialize(
        nodes.selectExpr(
            "node",
            "parent AS ahead",
            "node AS least",
            f"struct({', '.join(sum_columns)}) AS own",
            *sum_columns,
        )
    )
    prev_receiver_count = None
    while True:
        # Sums propagated around a cycle may overflow, but they are discarded at the end.
        sums = F.struct(*(F.try_sum(name).alias(name) for name in sum_columns))
        incoming_sums = state.groupBy(F.col("ahead").alias("node")).agg(
            sums.alias("handed")
        )
        ancestors = state.selectExpr("node AS ahead", "struct(ahead, least) AS onward")
        next_state = (
            lookup_join(state, ancestors, "ahead", "left")
            .join(incoming_sums, "node", "left")
            .selectExpr(
                "node",
                "onward.ahead",
                "least(least, onward.least) AS least",
                "own",
                *(
                    f"try_add({name}, coalesce(handed.{name}, 0)) AS {name}"
                    for name in sum_columns
                ),
                "handed IS NOT NULL AS receives",
                "onward.least AS loop",
                "handed IS NOT NULL AND onward.least < least AS unsettled",
            )
        )
        next_state, metrics = observe(
            next_state,
            receivers=F.count_if("receives"),
            unsettled=F.count_if("unsettled"),
        )
        state = _checkpoint_state(next_state, state)
        if (
            metrics.get["receivers"] in (0, prev_receiver_count)
            and not metrics.get["unsettled"]
        ):
            break
        prev_receiver_count = metrics.get["receivers"]

    totals = F.struct(*(F.sum(f"own.{name}").alias(name) for name in sum_columns))
    cycle_totals = (
        state.filter("loop IS NOT NULL").groupBy("loop").agg(totals.alias("total"))
    )
    cycle_nodes = salted_join(
        state.filter("receives"), cycle_totals, "loop", "inner", spread_by="node"
    )
    return union_batches(
        state.filter("NOT receives").select("node", *sum_columns),
        cycle_nodes.select("node", "total.*"),
    )
