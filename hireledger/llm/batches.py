"""Helpers for running numpy over size-limited Arrow batches, and array utilities shared by several operators."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# The constants of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured: intermediate arrays use about 30x a batch's text size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def with_arrow_column(
    df: DataFrame,
    name: str,
    data_type: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    source: Column,
) -> DataFrame:
    """Add a column by applying ``batch_fn`` to each Arrow batch of ``source``. The other columns stay in the JVM."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(batch_fn, batches)

    limit_arrow_batch_size(df.sparkSession)
    # Marked nondeterministic only to stop the optimizer re-evaluating the UDF in every filter and column that uses it.
    return df.withColumn(
        name, F.arrow_udf(map_batches, data_type).asNondeterministic()(source)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values."""
    mixed = values.astype(np.uint64) + _SPLITMIX_GAMMA
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _SPLITMIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SPLITMIX_MULTIPLIER_2
    return mixed ^ (mixed >> np.uint64(31))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all ``keys`` are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric Arrow lists into a single numpy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, in order: word i is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), list_lengths(word_lists)
        )[non_empty]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and row index of each ``width``-word shingle. A shorter text is one shingle."""
        num_words = len(self.codes)
        padded = np.append(
            self.vocabulary_hashes()[self.codes], np.zeros(width, np.uint64)
        )
        remaining = np.cumsum(self.counts)[self.rows] - np.arange(num_words)
        hashes = np.zeros(num_words, np.uint64)
        for offset in range(width):
            hashes *= _SPLITMIX_GAMMA
            hashes += padded[offset : offset + num_words] * (remaining > offset)
        is_complete = remaining >= np.minimum(self.counts, width)[self.rows]
        return hashes[is_complete], self.rows[is_complete]
