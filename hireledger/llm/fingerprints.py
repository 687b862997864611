"""Weighted MinHash fingerprints of texts, using consistent weighted sampling.

A text is treated as a bag of words weighted by term frequency. Each sample selects one word and a quantized level of
its weight, using gamma variates that depend only on the word (Ioffe, "Improved Consistent Sampling, Weighted Minhash
and L1 Sketching", 2010). The probability that two texts match in a sample equals their generalised Jaccard
similarity: the sum of the per-word minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.batches import (
    Words,
    list_lengths,
    find_runs,
    splitmix64,
    to_list_array,
    with_arrow_column,
)
from hireledger.llm.expressions import let, text_of, unique_column_name

SAMPLE_BYTES = 4
_SAMPLES_PER_CHUNK = 16
_TERMS_PER_CHUNK = 2048
_TERM_MASK = np.uint64(0xFFFFFFFF)


def _hash_to_uniform(word_hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Map each word hash and seed to a uniform value in (0, 1), mixing 32 bits at a time with multiply-xorshift."""
    word_halves = word_hashes.view(np.uint32).reshape(-1, 2)
    seed_halves = seeds.view(np.uint32).reshape(-1, 2)
    bits = (word_halves[:, 0] ^ seed_halves[:, :1]) * np.uint32(0x85EBCA6B)
    bits ^= bits >> np.uint32(15)
    bits += word_halves[:, 1] ^ seed_halves[:, 1:]
    bits *= np.uint32(0xC2B2AE35)
    return (
        (bits >> np.uint32(9)).view(np.int32).astype(np.float32) + np.float32(0.5)
    ) * np.float32(2**-23)


def _draw_weighted_samples(
    word_hashes: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value to minimize and the quantized weight level for each sample and weighted word."""
    uniforms = [_hash_to_uniform(word_hashes, row) for row in seeds]
    step = -np.log(uniforms[0] * uniforms[1])
    scale = -np.log(uniforms[2] * uniforms[3])
    levels = np.floor(log_weights / step + uniforms[4])
    return scale * np.exp(step * (uniforms[4] - levels - 1)), levels


def compute_minhash_signatures(texts: pa.Array, samples: int, seed: int) -> np.ndarray:
    """Return one signature of 32-bit samples per text. A text with no words has an all-zero signature."""
    words = Words.of(texts)
    doc_word_pairs, weights = np.unique(
        words.rows.astype(np.int64) << 32 | words.codes, return_counts=True
    )
    # A *term* is a (word, weight) pair. Most recur across the batch, so deduplicate them to sample each only once.
    terms = pa.array(weights << 32 | doc_word_pairs & 0xFFFFFFFF).dictionary_encode()
    pair_term_ids = terms.indices.to_numpy()
    terms = terms.dictionary.to_numpy()
    hashes = words.vocabulary_hashes()[terms & 0xFFFFFFFF]
    # Assign term ids in hash order so that ties break the same way in every batch.
    order = np.argsort(hashes)
    hashes = hashes[order]
    log_weights = np.log(terms[order] >> 32).astype(np.float32)
    pair_term_ids = np.argsort(order)[pair_term_ids]
    starts, _ = find_runs(doc_word_pairs >> 32)
    rows = doc_word_pairs[starts] >> 32
    term_ids = np.arange(len(terms), dtype=np.uint64)

    seeds = splitmix64(
        splitmix64(np.array([seed])) + np.arange(5 * samples, dtype=np.uint64)
    ).reshape(samples, 5)
    signatures = np.zeros((len(texts), samples), np.uint32)
    for sample_start in range(0, samples if len(terms) else 0, _SAMPLES_PER_CHUNK):
        chunk_seeds = seeds[sample_start : sample_start + _SAMPLES_PER_CHUNK].T.copy()
        values, levels = np.empty((2, chunk_seeds.shape[1], len(terms)), np.float32)
        for term_start in range(0, len(terms), _TERMS_PER_CHUNK):
            chunk = slice(term_start, term_start + _TERMS_PER_CHUNK)
            values[:, chunk], levels[:, chunk] = _draw_weighted_samples(
                hashes[chunk], log_weights[chunk], chunk_seeds
            )
        for sample, (value, level) in enumerate(zip(values, levels), sample_start):
            # Positive floats sort like their bit patterns, so one integer minimum finds both the value and its term.
            keys = value.view(np.uint32).astype(np.uint64) << np.uint64(32) | term_ids
            min_term_ids = (
                np.minimum.reduceat(keys.take(pair_term_ids), starts) & _TERM_MASK
            )
            signatures[rows, sample] = splitmix64(
                hashes[min_term_ids] + level[min_term_ids].astype(np.uint64)
            )
    return signatures


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add a binary fingerprint of ``samples`` samples for each text, without truncating the text.

    ``columns`` maps output columns to text columns, by default ``fingerprint`` to ``text``. Columns passed in the
    same call share computation. Words are split on ASCII whitespace, and ASCII letters are lowercased.

    Fingerprints are independent of other rows, so duplicate rows get the same one. Null, empty and blank texts get
    an all-zero fingerprint. Existing output columns are overwritten, and empty input yields empty output.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    columns = columns or {"fingerprint": "text"}

    def fingerprint_batch(text_lists: pa.Array) -> pa.Array:
        texts = text_lists.flatten().dictionary_encode()
        signatures = compute_minhash_signatures(texts.dictionary, samples, seed).astype(
            ">u4"
        )
        fingerprints = pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        )
        return to_list_array(fingerprints.take(texts.indices), list_lengths(text_lists))

    temp_column = unique_column_name(docs, "fingerprints")
    result_df = with_arrow_column(
        docs,
        temp_column,
        "array<binary>",
        fingerprint_batch,
        F.array(*map(text_of, columns.values())),
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[index] for index, name in enumerate(columns)}
    ).drop(temp_column)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the weighted Jaccard similarity of two texts as the fraction of matching fingerprint samples."""

    def match_fraction(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return F.substring(pair[0], start, SAMPLE_BYTES) == F.substring(
                pair[1], start, SAMPLE_BYTES
            )

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(SAMPLE_BYTES))
        return F.size(F.filter(starts, matches_at)) * SAMPLE_BYTES / F.length(pair[0])

    return let(F.array(left, right), match_fraction)
