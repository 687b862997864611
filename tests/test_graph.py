"""Test root finding, subtree sums and connected components against naive Python implementations."""

import random

import pytest

from hireledger.operators.graph import find_roots, label_components, subtree_sums
from hireledger.plans.reports.links import group_duplicate_contacts
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: a long chain, a long cycle with a tail, a star, a self-loop, an orphan and random edges."""
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(70)} | {70: None}
    edges |= {node: node + 1 for node in range(100, 140)} | {140: 120}
    edges |= {node: 200 for node in range(200, 240)} | {300: 999}
    edges |= {node: rng.choice([None, *range(400, 460)]) for node in range(400, 460)}
    node_ids = dict(
        zip([*edges, 999], map(str, rng.sample(range(1000, 9999), len(edges) + 1)))
    )
    return {node_ids[node]: node_ids.get(parent) for node, parent in edges.items()}


def get_ancestor_path(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_find_roots_matches_naive_traversal(spark, parents):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        next_parent = parents[path[-1]]
        expected.append(
            (node, None, None, None)
            if next_parent in path
            else (node, path[-1], len(path) - 1, next_parent)
        )
    assert_same_rows(
        find_roots(make_df(spark, parents.items(), "node string, parent string")),
        expected,
    )


def test_subtree_sums_count_each_node_once_even_in_cycles(spark, parents):
    rows = [(node, parent, int(node)) for node, parent in parents.items()]
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    expected = [
        (root, sum(int(node) for node in parents if root in paths[node]))
        for root in parents
    ]
    assert_same_rows(
        subtree_sums(
            make_df(spark, rows, "node string, parent string, n bigint"), ["n"]
        ),
        expected,
    )


def test_labels_connected_components(spark, parents):
    rng = random.Random(4)
    edges = [edge for edge in parents.items() if edge[1] in parents] + [
        tuple(rng.sample(list(parents), 2))
    ] * 2
    components = {node: {node} for node in parents}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    nodes_df = make_df(spark, [(node,) for node in parents], "node string")
    labelled_df = label_components(
        nodes_df, make_df(spark, edges, "one string, other string")
    )
    assert_same_rows(
        labelled_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_email_shared_by_over_fifty_contacts_is_treated_as_placeholder(spark):
    # Synthetic email addresses.
    duplicates = [(f"a{i:02}", " Pat@example.com", None) for i in range(50)]
    placeholders = [(f"b{i:02}", "none@example.com", None) for i in range(51)]
    contacts_df = make_df(
        spark,
        duplicates + placeholders,
        "contact_id string, email string, mobile_phone string",
    )
    expected = [(key, "a00", 50) for key, *_ in duplicates] + [
        (key, key, 1) for key, *_ in placeholders
    ]
    assert_same_rows(group_duplicate_contacts(contacts_df), expected)
