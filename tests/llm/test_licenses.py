"""Test license scanning against a brute-force phrase search. The modified notices are synthetic."""

import random
import re

import pytest

from hireledger.llm.license_templates import TEMPLATES, LicenseTemplate
from hireledger.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

PHRASES = {
    "mit": b"mit license".split(),
    "apache": b"apache license".split(),
    "gpl": b"general public license".split(),
}
NOTICE = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def plain_search(text):
    tokens = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    num_tokens = len(tokens)
    candidates = (
        (start, label, phrase)
        for start in range(num_tokens)
        for label, phrase in PHRASES.items()
    )
    return num_tokens, [
        (start, label)
        for start, label, phrase in candidates
        if tokens[start : start + len(phrase)] == phrase
    ]


def test_finds_all_base_phrase_occurrences(strained):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mİt",
        "Apache",
        "general",
        "PUBLIC",
        "license",
        "License",
        "licenseé",
        "general public",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit license " * 3000,
        prose(150_000, 1) + " Apache-License",
    ]
    texts += [
        rng.choice([" ", "_", ", ", "\n"]).join(rng.choices(fragments, k=30))
        for _ in range(200)
    ]
    rows = sorted(
        scan_licenses(
            documents(strained, texts, ["id", "words", "spans", "label"])
        ).collect()
    )
    actual = [
        (row.n_words, [(span.start, span.label) for span in row.spans if span.base])
        for row in rows
    ]
    assert actual == list(map(plain_search, texts))


def test_modified_notice_matches_are_merged_across_diagonals_and_verified(spark):
    tokens = NOTICE.split()
    texts = [
        f"one two {NOTICE} three",
        " ".join([*tokens[:8], "and", "company", *tokens[8:20], *tokens[21:]]),
        " ".join(tokens[:15]),
        " ".join([*tokens[:15], prose(40, 1), *tokens[15:]]),
        " ".join([*tokens[15:], *tokens[:15]]),
        next(
            template.text
            for template in TEMPLATES
            if template.label == "lgpl" and "library" in template.text
        ),
        "Licensed under CC BY-NC 4.0. All rights reserved.",
    ]
    spans_by_doc = collect_by_doc_id(scan_licenses(documents(spark, texts)), "spans")
    non_base_matches = [
        [
            (span.label, span.start, span.end, round(span.score, 2))
            for span in spans
            if not span.base
        ]
        for spans in spans_by_doc
    ]
    assert non_base_matches[:5] == [
        [("mit", 2, 31, 1)],
        [("mit", 0, 30, 0.93)],
        [],
        [],
        [],
    ]
    assert {label for label, *_ in non_base_matches[5]} == {"lgpl"}
    assert non_base_matches[6] == [("cc-by-nc", 2, 5, 1), ("proprietary", 7, 10, 1)]


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (1, "MIT license"),
        (1, "MIT license"),
        (1, "no such thing"),
        (None, "a MIT license"),
        (None, None),
    ]
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(spans)"
    )
    assert_same_rows(
        result_df, [(1, 2, 1), (1, 2, 1), (1, 3, 0), (None, 3, 1), (None, 0, 0)]
    )


def test_keeps_all_tied_template_matches(spark):
    templates = [LicenseTemplate("b", "Gratis"), LicenseTemplate("a", "gratis")]
    (spans,) = collect_by_doc_id(
        scan_licenses(documents(spark, ["all gratis"]), templates), "spans"
    )
    assert [span[:3] for span in spans] == [(1, 2, "a"), (1, 2, "b")]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
