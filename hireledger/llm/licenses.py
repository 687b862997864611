"""Detect licence text in documents by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to an index of template n-grams. A match votes for its *diagonal*:
its position in the document minus its offset in the template. An exact match puts all its votes on one diagonal,
while an inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore merged, and
their matched words are aligned to verify the span.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireledger.llm.expressions import text_of
from hireledger.llm.license_templates import TEMPLATES, LicenseTemplate

# Any non-alphanumeric ASCII character ends a word. Java uses a lookup table for listed characters but tests ranges one by one.
WORD_PATTERN = "[^{}]+".format(
    "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# Limits the size of the broadcast index.
MAX_TEMPLATE_WORDS = 200_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_SCHEMA = "array<struct<template: int, label: string, base: boolean, length: int, offset: int, expected: array<string>>>"
_DOCUMENT_KEY = ("id", "text_hash")
_TEMPLATE_MATCH_KEY = (*_DOCUMENT_KEY, "template", "label", "base", "length")


def _build_ngram_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], width: int
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams with their ``offset``, and the distinct n-gram widths. A short template is one n-gram."""
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_LOWER_CASE))
        for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs a word, and together they may have {MAX_TEMPLATE_WORDS}"
        )
    ngrams = [
        {
            "template": template_id,
            "label": template.label,
            "base": template.base,
            "length": len(words),
            "offset": offset,
            "expected": words[offset : offset + width],
        }
        for template_id, (template, words) in enumerate(zip(templates, template_words))
        for offset in range(max(1, len(words) - width + 1))
    ]
    index_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(ngrams)), _INDEX_SCHEMA))
    )
    return index_df.withColumn("gram", F.xxhash64("expected")), sorted(
        {len(ngram["expected"]) for ngram in ngrams}
    )


def _find_ngram_matches(
    texts_df: DataFrame, templates: Sequence[LicenseTemplate], width: int
) -> DataFrame:
    """Find each ``position`` where a template n-gram occurs in a text, comparing words to rule out hash collisions."""
    index_df, widths = _build_ngram_index(texts_df.sparkSession, templates, width)
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    shifts = range(widths[-1])
    shifted_words = (
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in shifts
    )
    ngram_words = [F.col("ahead")[f"word{shift}"] for shift in shifts]
    ngrams_df = (
        texts_df.select(
            *_DOCUMENT_KEY,
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            *_DOCUMENT_KEY,
            F.posexplode(F.arrays_zip(*shifted_words)).alias("position", "ahead"),
        )
        .withColumn(
            "gram", F.explode(F.array(*(F.xxhash64(*ngram_words[:n]) for n in widths)))
        )
    )
    words_match = F.slice(F.array(*ngram_words), 1, F.size("expected")) == F.col(
        "expected"
    )
    return ngrams_df.join(F.broadcast(index_df), "gram").filter(words_match)


def _group_by_diagonal(matches_df: DataFrame) -> DataFrame:
    """Collect each diagonal's matched words as (``position`` in the text, ``offset`` in the template) pairs."""
    matched_offsets = F.sequence("offset", F.col("offset") + F.size("expected") - 1)
    return (
        matches_df.groupBy(
            *_TEMPLATE_MATCH_KEY,
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(
            F.array_distinct(F.flatten(F.collect_set(matched_offsets))).alias("offsets")
        )
        .withColumn("votes", F.size("offsets"))
        .withColumn(
            "words",
            F.expr(
                "transform(offsets, at -> struct(diagonal + at AS position, at AS offset))"
            ),
        )
    )


def _count_aligned_words(words: Column) -> Column:
    """Scan matched words in text order, counting those that also advance in the template and tracking their span."""

    def extend_alignment(acc: Column, word: Column) -> Column:
        extended = F.struct(
            F.when(acc.matched == 0, word.position).otherwise(acc.start).alias("start"),
            (word.position + 1).alias("end"),
            word.offset.alias("offset"),
            (acc.matched + 1).alias("matched"),
        )
        return F.when(
            (word.position >= acc.end) & (word.offset > acc.offset), extended
        ).otherwise(acc)

    return F.aggregate(
        F.sort_array(words),
        F.expr("struct(0 AS start, 0 AS end, -1 AS offset, 0 AS matched)"),
        extend_alignment,
    )


def _find_license_spans(
    texts_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    width: int,
    drift: int,
    min_score: float,
) -> DataFrame:
    if width < 1 or drift < 0 or not 0 < min_score <= 1:
        raise ValueError(
            "width must be positive, drift not negative, and min_score in (0, 1]"
        )
    diagonal_window = (
        Window.partitionBy(*_DOCUMENT_KEY, "template")
        .orderBy("diagonal")
        .rangeBetween(-drift, drift)
    )
    is_exact_match = F.col("votes") == F.col("length")
    rank_key = F.struct("votes", (-F.col("diagonal")).alias("earliest"))
    # Keep exact matches as they are. Otherwise, merge nearby diagonals into the one with the most votes.
    merged_df = (
        _group_by_diagonal(_find_ngram_matches(texts_df, templates, width))
        .withColumns(
            {
                "leader": F.max(rank_key).over(diagonal_window),
                "around": F.collect_list("words").over(diagonal_window),
            }
        )
        .filter(is_exact_match | ~F.col("base") & (rank_key == F.col("leader")))
        .withColumn(
            "line",
            _count_aligned_words(
                F.when(is_exact_match, F.col("words")).otherwise(F.flatten("around"))
            ),
        )
    )
    verified_df = merged_df.selectExpr(
        *_TEMPLATE_MATCH_KEY,
        "line.start",
        "line.end",
        "line.matched / greatest(length, line.end - line.start) AS score",
    ).filter(F.col("score") >= min_score)
    # Related licences differ by only a word or two, so keep only the top-scoring matches among those with nearby starts.
    start_window = (
        Window.partitionBy(*_DOCUMENT_KEY, "base")
        .orderBy("start")
        .rangeBetween(-width, width)
    )
    return verified_df.withColumn("best", F.max("score").over(start_window)).filter(
        "score = best"
    )


def _prepare_texts(docs_df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts_df = docs_df.select(
        F.col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    return texts_df.withColumn("text_hash", F.xxhash64("text"))


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    width: int = 3,
    drift: int = 4,
    min_score: float = 0.78,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: its id, ``n_words`` and ``spans`` (``start``, ``end``, ``label``, ``base``, ``score``).

    Positions are zero-based word offsets with an exclusive end. A word is a run of ASCII letters, ASCII digits and
    non-ASCII characters, with A to Z lower-cased. N-grams have ``width`` words, and diagonals up to ``drift`` apart
    are merged. The score is the matched fraction of the template or the span, whichever is longer.

    Null or empty text has no words and no spans, and long text is not truncated. Spans are sorted by start, end and
    label, and matches that tie on score are all kept. Duplicate rows, and rows with a null or duplicate id, each get
    the result for their own text. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = _prepare_texts(docs_df, id_column, text_column)
    spans_df = (
        _find_license_spans(texts_df, templates, width, drift, min_score)
        .groupBy(F.struct(*_DOCUMENT_KEY).alias("document"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("start", "end", "label", "base", "score"))
            ).alias("spans")
        )
    )
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    return (
        texts_df.select(
            F.struct(*_DOCUMENT_KEY).alias("document"), n_words.alias("n_words")
        )
        .join(spans_df, "document", "left")
        .select(
            F.col("document.id").alias(id_column),
            "n_words",
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )
