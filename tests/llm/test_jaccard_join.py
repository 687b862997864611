"""Test the shingle-based Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hireledger.llm.jaccard_join import (
    Tile,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words


def brute_force_jaccard_join(rows, threshold, shingle_size):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(1, len(tokens) - shingle_size + 1))
                if tokens
            }
        )
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if shingle_sets[left] and len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold * len(shingle_sets[left] | shingle_sets[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            merged_group = groups[left] | groups[right]
            for member in merged_group:
                groups[member] = merged_group
    group_ids = [min(rows[member][0] for member in group) for group in groups]
    return [
        (doc_id, len(shingle_sets[i]), group_ids[i], link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_corpus(seed):
    """Build variants above and below the threshold, a chain, templates, a shared passage, duplicates and edge cases."""
    rng = random.Random(seed)
    base = words(120, seed)
    passage = words(30, seed + 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d e f g",
        "A B C D E F G H",
        "é b",
        "É b",
    ]
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(base))] = rng.choice("xyz")
        texts.append(" ".join(edited))
    chain = words(400, seed + 2)
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 320, 8)]
    texts += [" ".join(passage + words(i % 9, 1000 + i)) for i in range(40)]
    texts += [" ".join(words(24, seed + 3) + words(5, 2000 + i)) for i in range(4)]
    ids = rng.sample(range(-500, 500), len(texts))
    return [*zip(ids, texts), (ids[-1], texts[-1]), (2**62 + 1, "one")]


@pytest.mark.parametrize(
    ("threshold", "width", "options"),
    [(Fraction(3, 4), 5, {}), (Fraction(1, 2), 2, {"tile_rows": 7, "orders": 5})],
)
def test_groups_and_link_counts_match_brute_force(strained, threshold, width, options):
    rows = make_near_duplicate_corpus(width)
    docs_df = documents(
        strained, [*rows, (None, "one")], ["id", "size", "twin", "component_id"]
    )
    groups_df = find_near_duplicate_groups(
        docs_df, float(threshold), width, count_links=True, **options
    )
    assert_same_rows(groups_df, brute_force_jaccard_join(rows, threshold, width))


def test_groups_match_brute_force_when_connected_pairs_are_skipped(spark):
    rows = make_near_duplicate_corpus(9)
    expected = [row[:3] for row in brute_force_jaccard_join(rows, Fraction(3, 4), 5)]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), tile_rows=2), expected
    )


def test_long_texts_are_not_truncated(spark):
    prefix = words(150_000, 1)
    rows = list(
        enumerate(
            " ".join(prefix + suffix) for suffix in ([], words(10, 2), words(60_000, 3))
        )
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), count_links=True),
        brute_force_jaccard_join(rows, Fraction(3, 4), 5),
    )


def test_extra_orderings_prune_candidates_without_false_negatives():
    rng = random.Random(0)
    num_sets = 80
    set_size = 20
    threshold = Fraction(3, 4)
    sets = [sorted(rng.sample(range(60), set_size)) for _ in range(num_sets // 2)] * 2
    rows = np.repeat(np.arange(num_sets), set_size)
    all_indices = np.arange(num_sets)
    tile = Tile(
        np.full(num_sets, set_size),
        rows,
        np.ravel(sets),
        rows * 0 + 1,
        rows * 0,
        np.tile(np.arange(set_size), num_sets),
    )
    one_order_mask, three_order_mask = (
        tile.candidates(all_indices, all_indices, 0, orders, threshold)
        for orders in (1, 3)
    )
    is_similar = np.array(
        [[len({*a} & {*b}) >= threshold * len({*a, *b}) for b in sets] for a in sets]
    )
    assert (three_order_mask >= is_similar).all() and (
        one_order_mask >= three_order_mask
    ).all()
    assert three_order_mask.sum() < 0.85 * one_order_mask.sum()


def test_keeps_one_document_per_group(spark):
    text = " ".join(words(60, 0))
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, text),
        (7, "other"),
        (1, None),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (None, text)], ["component_id", "_turn"])
    )
    expected = [(3, text + " more"), (7, "other"), (1, None), (2, None), (None, text)]
    assert_same_rows(deduplicated_df, [(*row, "kept", "kept") for row in expected])


@pytest.mark.parametrize("crowded_id", [None, -1])
def test_skewed_id_is_spread_across_partitions(spark, crowded_id):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i if i % 3 else crowded_id, " ".join(words(9, i))) for i in range(300)]
    result_rows = (
        drop_near_duplicates(documents(session, rows))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows([row[:2] for row in result_rows], rows)
    assert (
        max(
            Counter(
                row.task for row in result_rows if row.doc_id == crowded_id
            ).values()
        )
        < 30
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_texts_have_no_near_duplicates(spark, texts):
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        [(doc_id, 0, doc_id) for doc_id in range(len(texts))],
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(documents(spark, []), 0)
