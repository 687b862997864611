"""Test PII detection and redaction. All names, addresses and numbers here are synthetic."""

import random
import re
from collections import Counter

import pytest

from hireledger.llm.pii import (
    FEATURE_SLOTS,
    SpanClassifier,
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from hireledger.llm.pii_labelers import LABELERS
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose, words

UNTRAINED_CLASSIFIER = SpanClassifier(
    {name: prior for name, (_, prior) in LABELERS.items()}, [0.0] * FEATURE_SLOTS
)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"..  -+@_(a0😀\n",
        "255",
        "256",
        "007",
        "10.0.0.1",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4@a.b",
        "000000000000000000001.0.00.3",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts, ["spans"]), UNTRAINED_CLASSIFIER),
        "spans",
    )
    assert [
        [span[:3] for span in spans if span.base] for spans in spans_by_doc
    ] == list(map(plain_base_spans, texts))


def test_redaction_extends_base_spans_and_preserves_non_pii(spark):
    cases = {
        "😀 write to ann@example.org.": "😀 write to <EMAIL>.",
        "ann [at] example [dot] org": "<EMAIL>",
        "Call (555) 010-0199 or 555-010-0198": "Call <PHONE> or <PHONE>",
        "SSN 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "SSN <SSN>, IBAN <IBAN>.",
        "Contact Jane Doe, born on 1980-02-03, of 12 Elm Street": "Contact <NAME>, born on <BIRTHDATE>, of <ADDRESS>",
        "from 2001:db8::8a2e:370:7334": "from <IP>",
        "4111111111111111 5555555555554444": "<CARD> <CARD>",
        "+1 (555) 010-0199 192.0.2.144": "<PHONE> <IP>",
        "10.0.0.1@example.org 10.0.0.2": "<EMAIL> <IP>",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(2000, 1),
        "4111111111111112 and 999.1.1.1 at 12:30:45 on 2024-05-06, for 1234567890 people",
        "Order 555-010-0199 is under the General Public License in New York",
    ]
    docs = documents(spark, [*cases, *cases, *clean_texts], ["span", "votes"])
    redacted = redact(docs, fit_span_classifier(docs))
    assert redacted.columns == docs.columns
    assert collect_by_doc_id(redacted, "text") == [
        *cases.values(),
        *cases.values(),
        *clean_texts,
    ]


def test_reliabilities_are_recovered_from_votes_alone():
    rng = random.Random(0)
    true_reliabilities = [0.95, 0.85, 0.75, 0.6]
    vote_counts = Counter(
        tuple(
            0 if rng.random() < 0.3 else label if rng.random() < p else -label
            for p in true_reliabilities
        )
        for label in rng.choices([1, -1], k=30_000)
    )
    assert estimate_reliabilities(vote_counts, [0.8] * 4) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_learns_context_not_covered_by_labelers(spark):
    name_texts = [
        f"the claimant {given} {family} testified"
        for given in ("Jane", "Paul")
        for family in ("Doe", "Weber")
    ]
    place_texts = [
        f"we reached {' '.join(words(2, seed)).title()} at noon" for seed in range(30)
    ]
    docs = documents(
        spark, ["the claimant Zorbla Quuxe testified", *place_texts, *name_texts * 10]
    )
    spans_by_doc = collect_by_doc_id(
        find_personal_data(docs, fit_span_classifier(docs)), "spans"
    )
    assert [span[:3] for span in spans_by_doc[0]] == [("name", 13, 25)]
    assert not any(spans_by_doc[1:31])


def test_long_runs_and_many_spans(spark):
    runs = ["a" * 300_000 + "@", "1" * 300_000, "1 " * 100_000, "+1" + "." * 200_000]
    texts = [
        *(f"{run} x@y.z" for run in runs),
        "x@y" + ".z" * 100_000,
        "é 10.0.0.1 " * 10_000,
    ]
    expected = [*(f"{run} <EMAIL>" for run in runs), "<EMAIL>", "é <IP> " * 10_000]
    assert (
        collect_by_doc_id(redact(documents(spark, texts), UNTRAINED_CLASSIFIER), "text")
        == expected
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    classifier = fit_span_classifier(docs)
    assert classifier.reliabilities == pytest.approx(UNTRAINED_CLASSIFIER.reliabilities)
    assert find_personal_data(docs, classifier).collect() == []
