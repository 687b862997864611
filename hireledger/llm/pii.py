"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's reliability from their agreement (Dawid and Skene, 1979; Ratner et al., "Data Programming",
2016). The resulting soft labels train a classifier on a span's shape and the words in and around it. The classifier
decides when labelers abstain or disagree, and so learns corpus-specific cues that the word lists lack.

All counts cover the whole corpus. Only two small tables are collected to the driver: one with a row per combination of
votes (at most 729) and one with a row per hashed feature (at most 16,384).
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.expressions import constant_array, let, prefix_scan, text_of
from hireledger.llm.pii_labelers import KINDS, LABELERS, candidates
from hireledger.session import materialize

FEATURE_SLOTS = 16_384
_EM_ITERATIONS = 100
_PRIOR_VOTES = 50
_RELIABILITY_RANGE = (0.55, 0.99)
# Soft label used when all labelers abstain. It is low so that rare true spans do not inflate the scores of similar ones.
_ABSTAIN_LABEL = 0.25
# Features are highly correlated, so their summed log-odds are damped and capped below the weight of one reliable vote.
_FEATURE_DAMPING = 0.35
_MAX_FEATURE_LOG_ODDS = 1.5


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def estimate_reliabilities(
    vote_counts: Mapping[tuple[int, ...], int], priors: Sequence[float]
) -> list[float]:
    """Estimate each labeler's accuracy when it votes, given the number of spans with each combination of votes."""
    reliabilities, (lower_bound, upper_bound) = list(priors), _RELIABILITY_RANGE
    # Spans with a single vote carry no information about accuracy and would only slow convergence.
    multi_vote_counts = sorted(
        (votes, count)
        for votes, count in vote_counts.items()
        if sum(map(abs, votes)) > 1
    )
    for _ in range(_EM_ITERATIONS):
        correct_votes, total_votes = [_PRIOR_VOTES * prior for prior in priors], [
            _PRIOR_VOTES
        ] * len(priors)
        weights = [_log_odds(reliability) for reliability in reliabilities]
        for votes, count in multi_vote_counts:
            log_odds = sum(map(operator.mul, votes, weights))
            for labeler_index, vote in enumerate(votes):
                if vote:
                    correct_votes[labeler_index] += count / (
                        1 + math.exp(-vote * log_odds)
                    )
                    total_votes[labeler_index] += count
        reliabilities = [
            min(upper_bound, max(lower_bound, correct / total))
            for correct, total in zip(correct_votes, total_votes)
        ]
    return reliabilities


def _apply_labelers(span: Column) -> Column:
    return F.array(*(labeler(span) for labeler, _ in LABELERS.values()))


def _vote_log_odds(votes: Column, reliabilities: Sequence[float]) -> Column:
    return reduce(
        operator.add,
        (
            votes[index] * _log_odds(reliability)
            for index, reliability in enumerate(reliabilities)
        ),
    )


def _hash_features(span: Column) -> Column:
    """Hash a span's shape, first word and adjacent words into feature slots, each combined with the span's kind."""
    shape = F.regexp_replace(F.regexp_replace(span.value, r"\p{L}+", "a"), "[0-9]", "9")
    features = (
        shape,
        F.regexp_extract(span.value, r"^\p{L}+|^\P{L}{0,3}", 0),
        F.regexp_extract(span.before, r"\p{L}*+\P{L}*+\z", 0),
        F.regexp_extract(span.after, r"^\P{L}*+\p{L}*+", 0),
    )
    hashes = (
        F.xxhash64(F.lit(index), span.kind, feature)
        for index, feature in enumerate(features)
    )
    return F.array(
        *(F.pmod(value, F.lit(FEATURE_SLOTS)).cast("int") for value in hashes)
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Scores candidate spans using labeler reliabilities, keyed by name, and a log-odds weight per feature slot."""

    reliabilities: dict[str, float]
    feature_weights: list[float]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = constant_array(self.feature_weights, "double")
        feature_log_odds = F.aggregate(
            _hash_features(span), F.lit(0.0), lambda acc, slot: acc + weights[slot]
        )
        clipped_log_odds = F.greatest(
            F.lit(-_MAX_FEATURE_LOG_ODDS),
            F.least(F.lit(_MAX_FEATURE_LOG_ODDS), feature_log_odds),
        )
        labeler_log_odds = let(
            _apply_labelers(span),
            lambda votes: _vote_log_odds(votes, list(self.reliabilities.values())),
        )
        return 1 / (1 + F.exp(-labeler_log_odds - clipped_log_odds))


def fit_span_classifier(
    docs_df: DataFrame, text_column: str = "text"
) -> SpanClassifier:
    """Fit a classifier on all candidate spans in an unlabelled corpus. Returns the priors if there are no candidates."""
    spans_df = docs_df.select(
        F.explode_outer(let(text_of(text_column), candidates)).alias("span")
    ).filter("span IS NOT NULL")
    span = F.col("span")
    counts_df = materialize(
        spans_df.select(
            _apply_labelers(span).alias("votes"), _hash_features(span).alias("slots")
        )
        .select("votes", F.posexplode("slots").alias("feature", "slot"))
        .groupBy("votes", "slot")
        .agg(
            F.count("*").alias("uses"), F.count_if(F.col("feature") == 0).alias("spans")
        )
    )
    vote_counts = {
        tuple(votes): total
        for votes, total in counts_df.groupBy("votes").agg(F.sum("spans")).collect()
    }
    reliabilities = estimate_reliabilities(
        vote_counts, [prior for _, prior in LABELERS.values()]
    )

    posterior = 1 / (1 + F.exp(-_vote_log_odds(F.col("votes"), reliabilities)))
    soft_label = F.when(F.exists("votes", lambda vote: vote != 0), posterior).otherwise(
        _ABSTAIN_LABEL
    )
    log_odds = F.log(
        (F.sum(soft_label * F.col("uses")) + 1)
        / (F.sum((1 - soft_label) * F.col("uses")) + 1)
    )
    weights = [0.0] * FEATURE_SLOTS
    for slot, weight in (
        counts_df.groupBy("slot").agg(F.round(log_odds * _FEATURE_DAMPING, 3)).collect()
    ):
        weights[slot] = weight
    return SpanClassifier(dict(zip(LABELERS, reliabilities)), weights)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span (0 for the first), followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans.end, F.greatest), 0)


def _detect_spans(text: Column, classifier: SpanClassifier, threshold: float) -> Column:
    def score_span(span: Column) -> Column:
        probability = F.when(span.certain, 1.0).otherwise(classifier.probability(span))
        sort_keys = {"start": span.start, "longest": -span.end, "added": ~span.certain}
        fields = sort_keys | {
            "end": span.end,
            "kind": span.kind,
            "probability": probability,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, index: ~span.added | (span.end > max_ends[index])
            ),
        )

    def to_sortable_result(span: Column) -> Column:
        fields = {
            "kind": span.kind,
            "start": span.start,
            "end": span.end,
            "base": ~span.added,
        }
        result = F.struct(
            *(value.alias(name) for name, value in fields.items()),
            span.probability.alias("probability"),
        )
        rank = F.array_position(F.lit(list(KINDS)), span.kind)
        return F.struct(
            span.start.alias("start"), rank.alias("rank"), result.alias("span")
        )

    accepted_spans = F.filter(
        F.transform(candidates(text), score_span),
        lambda span: span.probability >= threshold,
    )
    return F.sort_array(
        F.transform(
            let(F.sort_array(accepted_spans), drop_nested_spans), to_sortable_result
        )
    ).span


def find_personal_data(
    docs_df: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.7,
    text_column: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add a column with each text's PII spans, as structs of ``kind``, ``start``, ``end``, ``base``, ``probability``.

    Positions are zero-based code point offsets with an exclusive end. Base spans (email and IP addresses, card numbers
    and international phone numbers that pass validation) are always kept, with probability 1. The classifier adds spans
    that reach ``threshold`` and are not contained in another. Spans are sorted by start, then in ``KINDS`` order.

    Null or empty text has no spans, and text of any length is scanned in full. Duplicate rows are preserved, and empty
    input returns no rows. An existing ``output`` column is overwritten.
    """
    return docs_df.withColumn(
        output,
        let(
            text_of(text_column),
            lambda text: _detect_spans(text, classifier, threshold),
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    # Use a character array: an array slice costs O(slice length), whereas a substring costs O(offset).
    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def build_segment(gap_start: Column, index: Column) -> Column:
            span = F.get(spans, index)
            gap_end = F.coalesce(span.start, F.size(characters))
            gap_text = F.array_join(
                F.slice(characters, gap_start + 1, gap_end - gap_start), ""
            )
            placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(gap_end >= gap_start, F.concat_ws("", gap_text, placeholder))

        return F.array_join(F.transform(max_ends, build_segment), "")

    return let(
        F.split(text, ""),
        lambda characters: let(
            _running_max_end(spans),
            lambda max_ends: build_masked_text(characters, max_ends),
        ),
    )


def redact(
    docs_df: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``<EMAIL>``.

    Overlapping spans share one placeholder. All rows and other columns are preserved, and text that is null, empty or
    free of PII is unchanged.
    """

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, classifier, threshold),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
        )

    return docs_df.withColumn(
        text_column, F.coalesce(let(text_of(text_column), redact_text), text_column)
    )
