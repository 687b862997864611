"""Test the shard lookup table, shard assignment and sharded writes."""

from collections import Counter

import pytest

from hireledger.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

NAMES = [f"{number:03d}" for number in range(50)]


def test_equal_weight_shards_differ_by_at_most_one_slot():
    counts = Counter(build_lookup_table(NAMES))
    assert len(counts) == 50 and max(counts.values()) - min(counts.values()) == 1
    assert build_lookup_table(NAMES, 251) == build_lookup_table(NAMES[::-1], 251)


def test_slot_counts_are_proportional_to_weights():
    assert Counter(
        build_lookup_table({"a": 1, "b": 3, "c": 0.5}, 1009)
    ) == pytest.approx({"a": 224, "b": 673, "c": 112}, abs=1)


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(NAMES)
    after = build_lookup_table(NAMES[1:])
    assert sum(
        old != new and old != NAMES[0] for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(NAMES, 100), (NAMES, 47), ([], 7), ({"a": 0}, 7), (NAMES, 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_sharded_by_lookup_table_and_written_intact(
    strained, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (-(2**63), "x" * 2_000_000),
        (3, "same id"),
    ]
    lookup_table = build_lookup_table(NAMES[:4], 101)
    sharded_df = assign_shards(
        documents(strained, rows, ["shard", "slot", "_slot"]), lookup_table
    )
    stored = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row["_slot"]) for row in stored],
        [(*row, "kept") for row in rows],
    )
    assert all(row.shard == lookup_table[row.slot] for row in stored)
    assert len({(row.doc_id, row.slot) for row in stored}) == len(dict(rows))
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={row.shard}" for row in stored
    }


def test_rows_are_evenly_distributed_across_shards(spark):
    sharded_df = assign_shards(spark.range(100_000), build_lookup_table(NAMES), ["id"])
    assert [
        count for _, count in sharded_df.groupBy("shard").count().collect()
    ] == pytest.approx([2000] * 50, rel=0.1)


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), ["a"]), str(tmp_path / "shards")
        ).collect()
        == []
    )
