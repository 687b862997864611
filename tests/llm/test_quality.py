"""Test the additive quality model on held-out rows. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hireledger.llm.additive_model import fit_additive_model
from hireledger.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose, words

LABELS_SCHEMA = "doc_id long, quality int"


def junk(count, seed):
    tokens = words(count, seed)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * count][
        seed % 3
    ]


def held_out_accuracy(label_fn, pairs):
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (4000, 4))
    true_labels = label_fn(*features.T)
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.05)).astype(float)
    model = fit_additive_model(features[:3000], noisy_labels[:3000], pairs)
    return (
        np.mean((model.probabilities(features[3000:]) > 0.5) == true_labels[3000:]),
        model,
    )


def test_model_learns_non_monotonic_effect():
    assert held_out_accuracy(lambda a, b, c, d: abs(a) < 0.5, pairs=0)[0] > 0.97


def test_pairwise_terms_learn_interactions_that_main_effects_miss():
    accuracy, model = held_out_accuracy(lambda a, b, c, d: b * d > 0, pairs=1)
    assert accuracy > 0.93 and (1, 3) in model.tables
    assert held_out_accuracy(lambda a, b, c, d: b * d > 0, pairs=0)[0] < 0.6


def test_extracts_features_from_short_text():
    empty_features, features = text_features(pa.array(["", "The cat cat\n| |\n| |"]))
    expected = {
        "words": 7,
        "stop_words": 1 / 7,
        "letterless_words": 4 / 7,
        "repeated_lines": 1 / 3,
        "symbols": 4 / 19,
    }
    expected |= {
        "stuttered_words": 4 / 7,
        "commonest_word": 3 / 7,
        "repeated_trigrams": 1 / 7,
    }
    assert not empty_features.any()
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_separates_junk_from_prose_despite_label_noise(spark):
    rng = random.Random(0)
    true_labels = [rng.random() < 0.8 for _ in range(900)]
    texts = [
        (prose if is_good else junk)(rng.randint(20, 200), seed)
        for seed, is_good in enumerate(true_labels)
    ]
    labels = [
        (doc_id, int(true_labels[doc_id] ^ (rng.random() < 0.03)))
        for doc_id in range(600)
    ]
    docs = documents(spark, [*texts, prose(300, 1) + junk(200_000, 3)])
    scores = collect_by_doc_id(
        score_quality(
            docs,
            fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA), 500),
        ),
        "score",
    )
    assert np.mean((np.array(scores[600:-1]) >= 0.7) == true_labels[600:]) > 0.97
    assert scores[-1] < 0.7


def test_edge_case_rows_and_labels(spark):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one")],
        ["score", "label", "id", "features"],
    )
    labels = [
        (0, 0),
        (3, 1),
        (3, 1),
        (4, 1),
        (4, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (99, 1),
    ]
    scored = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert scored.columns == docs.columns
    assert collect_by_doc_id(scored, "score") == pytest.approx([2.5 / 4] * 8)


def test_empty_training_set(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_by_doc_id(
        score_quality(documents(spark, ["text"]), model), "score"
    ) == pytest.approx([0.75])
    assert score_quality(documents(spark, []), model).collect() == []
