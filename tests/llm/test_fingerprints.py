"""Test MinHash collision rates against the generalised Jaccard similarity."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hireledger.llm.fingerprints import (
    estimate_similarity,
    compute_minhash_signatures,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def similarity(first, second):
    first_counts = Counter(first.lower().split())
    second_counts = Counter(second.lower().split())
    return (first_counts & second_counts).total() / (
        first_counts | second_counts
    ).total()


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("a", "a a a"),
        ("a " * 100 + "b", "a " * 60 + "b " * 40),
        ("a b c d", "c d e f"),
        ("a b", "c d"),
        ("B a", "a b"),
        (prose(300, 1) + " " + prose(100, 2), prose(300, 1) + " " + prose(200, 3)),
    ],
    ids=["one_word", "same_words", "sets", "disjoint", "reordered", "prose"],
)
def test_collision_rate_approximates_jaccard_similarity(first, second):
    first_signature, second_signature = compute_minhash_signatures(
        pa.array([first, second]), 8192, seed=0
    )
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity(first, second), abs=0.02
    )


def test_fingerprint_is_independent_of_batch():
    texts = [prose(50 + 40 * seed, seed) for seed in range(30)]
    batch_signatures = compute_minhash_signatures(pa.array(texts), 100, seed=0)
    assert batch_signatures.tolist() == [
        compute_minhash_signatures(pa.array([text]), 100, seed=0)[0].tolist()
        for text in texts
    ]
    assert (
        batch_signatures != compute_minhash_signatures(pa.array(texts), 100, seed=1)
    ).mean() > 0.9


def test_edge_case_texts(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "one"], ["fingerprint", "_fingerprints"]
    )
    result_df = with_fingerprints(docs_df, samples=8)
    fingerprints = collect_by_doc_id(result_df, "fingerprint")
    assert result_df.columns == docs_df.columns
    assert (
        fingerprints[:3] == [bytes(32)] * 3
        and fingerprints[3] == fingerprints[-1]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )


def test_similarity_estimate_does_not_truncate_long_texts(spark):
    prefix = prose(100_000, 1)
    pairs = [(prefix, prefix), (prefix, f"{prefix} {prose(100_000, 2)}"), ("a", "")]
    pairs_df = spark.createDataFrame(
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    result_df = with_fingerprints(pairs_df, {"a": "a", "b": "b"}).withColumn(
        "near", estimate_similarity(F.col("a"), F.col("b"))
    )
    assert collect_by_doc_id(result_df, "near") == [
        1,
        pytest.approx(similarity(*pairs[1]), abs=0.15),
        0,
    ]


def test_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
