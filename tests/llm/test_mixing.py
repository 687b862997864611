"""Test mixing targets against an iterative reference allocation, and sampled mixes against their targets."""

import random
from collections import Counter
from itertools import cycle

import pytest

from hireledger.llm.mixing import Mixer, cyclic_weights
from tests.compare import assert_same_rows
from tests.llm.corpus import get_query_plan

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_budget(sizes, weights, budget, max_epochs):
    targets, remaining = {}, budget * sum(sizes.values())
    while pending := [name for name in sizes if name not in targets]:
        shares = {
            name: remaining * weights[name] / sum(weights[other] for other in pending)
            for name in pending
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in pending
            if shares[name] > max_epochs * sizes[name]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def test_mixes_meet_targets_and_are_nested_across_budgets(strained):
    rng = random.Random(0)
    budgets = [0.2, 0.9, 1.5, 5]
    counts = {"hot": 9000, "Z": 40, "a": 900, "é": 2500, None: 1500}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(0, 9), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = strained.createDataFrame(rows, SCHEMA)
    mixer = Mixer()
    plan = mixer.plan(docs, cyclic_weights(docs, [3, 1, 2]), budgets, max_epochs=2)
    sizes = {
        name: sum(len(text) // 2 for _, text, source in rows if source == name)
        for name in counts
    }
    previous_mix = Counter()
    for budget in budgets:
        targets = allocate_budget(
            sizes, {"Z": 3, "a": 1, "hot": 2, "é": 3, None: 1}, budget, 2
        )
        assert dict(
            plan.filter(plan.budget == budget).select("source", "target").collect()
        ) == pytest.approx(targets)
        mix = Counter(map(tuple, mixer.mix(docs, plan, budget).collect()))
        sampled_sizes = {
            name: sum(
                len(text) // 2 for _, text, source in mix.elements() if source == name
            )
            for name in sizes
        }
        assert sampled_sizes == pytest.approx(targets, abs=4.5)
        assert previous_mix <= mix and max(mix.values()) <= 2
        previous_mix = mix


def test_many_sources_are_ranked_and_capped_across_partitions(spark, capsys):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*sorted(f"{rng.choice('aZé～😀')}{i}" for i in range(600)), None]
    sizes = {name: int(2 ** rng.uniform(0, 10)) for name in names}
    docs = session.createDataFrame(
        [(doc_id, "w " * sizes[name], name) for doc_id, name in enumerate(names)],
        SCHEMA,
    )
    weights = cyclic_weights(docs, [3, 1, 2])
    expected = dict(zip(names, cycle([3, 1, 2])))
    assert dict(
        weights.collect()
    ) == expected and "SinglePartition" not in get_query_plan(weights, capsys)
    plan = Mixer().plan(docs, weights, [1.9], max_epochs=2)
    assert dict(plan.select("source", "target").collect()) == pytest.approx(
        allocate_budget(sizes, expected, 1.9, 2)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'a b' AS text", "'s' AS source")

    def sample_doc_ids(mixer, df):
        return {
            row.doc_id
            for row in mixer.mix(df, mixer.plan(df, weights, [0.5], 1), 0.5).collect()
        }

    weights = spark.createDataFrame([("s", 1.0)], WEIGHTS_SCHEMA)
    baseline_ids = sample_doc_ids(Mixer(), docs)
    assert len(baseline_ids) == 150
    assert (
        sample_doc_ids(Mixer(seed=1), docs)
        != baseline_ids
        == sample_doc_ids(Mixer(), docs.repartition(5))
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (3, "a b", "unweighted"),
        (4, "w " * 400_000, "long"),
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "a b", None), (None, "a b", None)], SCHEMA
    )
    docs = docs.selectExpr("*", "7 AS size", "7 AS key", "7 AS doc", "7 AS mix")
    weights = spark.createDataFrame(
        [("blank", 1.0), ("long", 1.0), (None, 1.0), ("absent", 9.0), ("x", None)],
        WEIGHTS_SCHEMA,
    )
    plan = Mixer().plan(docs, weights, [3], max_epochs=2)
    result = Mixer().with_copies(docs, plan, 3)
    assert result.columns == docs.columns
    assert_same_rows(
        result.selectExpr("doc_id", "size", "mix.size", "mix.target", "mix.copies"),
        [
            (1, 7, 0, 0, 0),
            (2, 7, 0, 0, 0),
            (3, 7, 2, 0, 0),
            (4, 7, 400_000, 800_000, 2),
            *[(None, 7, 1, 4, 2)] * 2,
        ],
    )


def test_empty_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        Mixer()
        .mix(docs, Mixer().plan(docs, cyclic_weights(docs, [1]), [1], 2), 1)
        .collect()
        == []
    )
