"""Score text quality with an additive model over character-, word- and line-level features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.additive_model import AdditiveModel, fit_additive_model
from hireledger.llm.batches import Words, list_lengths, find_runs, with_arrow_column
from hireledger.llm.expressions import text_of

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it of on that the this to was with "
    "au avec de des du en est et la le les par pour que qui sur un une "
    "das dem den der die ein eine für im ist mit nicht sich und von zu "
    "con del el las los para por se su una y"
).split()

# Byte classes, each measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
# Word patterns, each measured as a fraction of the text's words.
_WORD_PATTERNS = {
    "plain_words": r"^\pL+[.,;:!?]?$",
    "letterless_words": r"^\PL+$",
    "short_words": r"^.{1,3}$",
    "long_words": r"^.{15}",
    "vowelless_words": r"^[b-df-hj-np-tv-xz]+$",
    "stop_words": f"^(?:{'|'.join(STOP_WORDS)})$",
}
FEATURES = (
    "words",
    "word_length",
    "byte_entropy",
    *_BYTE_CLASSES,
    *_WORD_PATTERNS,
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
)


def _repeats(
    rows: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate 32-bit codes per text, returning the total and the maximum for any single code."""
    keys = np.sort(rows.astype(np.int64) << 32 | codes)
    starts, lengths = find_runs(keys)
    text_indices = keys[starts[lengths > 1]] >> 32
    repeat_counts = lengths[lengths > 1] - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, repeat_counts)
    return np.bincount(text_indices, repeat_counts, n_texts), max_repeats


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. All but the first three are ratios; empty texts yield all zeros."""
    n_texts, words = len(texts), Words.of(texts)
    histograms = np.zeros((n_texts, 256))
    for row, encoded in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        histograms[row] = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    byte_probs = histograms / n_bytes[:, None]

    def mean_per_word(vocab_values: pa.Array) -> np.ndarray:
        return (
            np.bincount(
                words.rows,
                vocab_values.to_numpy(zero_copy_only=False)[words.codes],
                n_texts,
            )
            / n_words
        )

    word_repeats, max_word_repeats = _repeats(words.rows, words.codes, n_texts)
    adjacent_repeat_rows = words.rows[1:][
        (words.codes[1:] == words.codes[:-1]) & (words.rows[1:] == words.rows[:-1])
    ]
    trigrams, trigram_rows = words.shingles(3)
    lines = pc.split_pattern(texts, "\n")
    non_empty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_rows = np.repeat(np.arange(n_texts), list_lengths(lines))[non_empty]
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[non_empty]
    columns = (
        words.counts,
        mean_per_word(pc.utf8_length(words.vocabulary)),
        -(
            byte_probs
            * np.log2(byte_probs, out=np.zeros_like(byte_probs), where=byte_probs > 0)
        ).sum(axis=1),
        *(
            histograms[:, list(byte_class)].sum(axis=1) / n_bytes
            for byte_class in _BYTE_CLASSES.values()
        ),
        *(
            mean_per_word(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in _WORD_PATTERNS.values()
        ),
        word_repeats / n_words,
        max_word_repeats / n_words,
        np.bincount(adjacent_repeat_rows, minlength=n_texts) / n_words,
        _repeats(trigram_rows, (trigrams >> np.uint64(32)).astype(np.int64), n_texts)[0]
        / n_words,
        _repeats(line_rows, line_codes, n_texts)[0]
        / np.maximum(np.bincount(line_rows, minlength=n_texts), 1),
    )
    return np.column_stack(columns)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train the quality model on up to ``max_rows`` labelled documents, sampled by lowest id hash.

    Labels are 1 for good and 0 for bad. Other labels, null ids and ids with conflicting labels are ignored, and
    examples are deduplicated by id. With no training data, the model scores every text 0.75.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), text_of(text_column).alias("text")
    )
    sample = (
        labels.select(
            F.col(id_column).alias("id"),
            F.col(label_column).cast("double").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )

    def serialize_features(batch: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in text_features(batch)], pa.binary())

    labelled = texts.join(F.broadcast(sample), "id")
    featurized = with_arrow_column(
        labelled, "features", "binary", serialize_features, F.col("text")
    )
    examples = featurized.groupBy("id", "label").agg(
        F.min("features").alias("features")
    )
    rows = sorted(examples.select(F.xxhash64("id"), "label", "features").collect())
    features = np.frombuffer(b"".join(row.features for row in rows)).reshape(
        len(rows), len(FEATURES)
    )
    return fit_additive_model(features, np.array([row.label for row in rows]))


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add the predicted probability that each text is good, based only on its full, untruncated content.

    Null texts are scored as empty strings, and identical texts get identical scores. Duplicate rows are preserved,
    and empty input gives empty output. An existing column named by ``output`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return with_arrow_column(docs, output, "double", score_batch, text_of(text_column))
