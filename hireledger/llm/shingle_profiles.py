"""Count word shingles across a corpus and profile each document by the shingles it shares with others.

Shingles unique to one document cannot contribute to an intersection, so they are only counted. Shingles that occur
in exactly the same documents, such as those of a copied passage, are collapsed into one weighted *bundle*.

Texts are shingled once and never shuffled. Each batch sends its distinct shingles to hash buckets, at ten bytes
each, and the buckets respond with the shared ones. Even a shingle present in every document reaches its bucket
only once per batch, and no step holds more than one batch or one bucket in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.batches import (
    Words,
    limit_arrow_batch_size,
    flatten_lists,
    list_lengths,
    concat_ranges,
    find_runs,
    splitmix64,
    lengths_to_offsets,
    to_list_array,
)

TEXT_BYTES_PER_BUCKET = 8 << 20
_ROW_BITS = 15
_BATCH_BITS = 20

# ``holder`` identifies a posting list: the rows of a batch that contain a shingle. It is the row index for a single
# row, or a ``crowd`` id for several. The batch metadata (``roster``) stores the members of each posting list. It is
# attached to the batch's first request and passed through unchanged in the response.
_BATCH_METADATA_FIELD = "roster struct<ids: array<long>, sizes: array<long>, holder_sizes: array<long>, members: array<long>>"
_REQUEST_SCHEMA = (
    "bucket int, batch long, shingle array<long>, first array<short>, count array<short>, crowd array<int>, "
    + _BATCH_METADATA_FIELD
)
_RESPONSE_SCHEMA = (
    "batch long, holder array<int>, bundle array<long>, frequency array<long>, anchor array<long>, "
    "weight array<long>, " + _BATCH_METADATA_FIELD
)
_PROFILE_SCHEMA = "id long, size long, bundles array<struct<bundle: long, weight: long, anchor: long, offset: long>>"


def _build_bucket_requests(
    batch_id: int, texts: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    """Group the batch's distinct shingles into one request per non-empty bucket, preceded by a metadata row."""
    shingles, rows = Words.of(texts["text"]).shingles(width)
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    distinct, _ = find_runs(shingles, rows)
    shingles = shingles[distinct]
    rows = rows[distinct]

    starts, counts = find_runs(shingles)
    repeated = np.flatnonzero(counts > 1)
    posting_rows = rows[concat_ranges(starts[repeated], counts[repeated])]
    posting_hashes = np.add.reduceat(
        splitmix64(posting_rows), lengths_to_offsets(counts[repeated])
    )
    _, unique_indices, inverse_indices = np.unique(
        posting_hashes, return_index=True, return_inverse=True
    )
    unique_indices = repeated[unique_indices]
    multi_row_ids = np.zeros(len(starts), np.int32)
    multi_row_ids[repeated] = len(texts) + inverse_indices
    metadata = {
        "ids": texts["id"].to_numpy(),
        "sizes": np.bincount(rows, minlength=len(texts)),
        "holder_sizes": np.append(
            np.ones(len(texts), np.int64), counts[unique_indices]
        ),
        "members": np.append(
            np.arange(len(texts)),
            rows[concat_ranges(starts[unique_indices], counts[unique_indices])],
        ),
    }

    bucket_ids = (
        (shingles[starts] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).astype(np.int64)
    bucket_starts, lengths = find_runs(bucket_ids)
    bucket_ids = np.append(hash((batch_id,)) % buckets, bucket_ids[bucket_starts])
    lengths = np.append(0, lengths)
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "batch": np.full(len(bucket_ids), batch_id),
            "shingle": to_list_array(shingles[starts].view(np.int64), lengths),
            "first": to_list_array(rows[starts].astype(np.int16), lengths),
            "count": to_list_array(counts.astype(np.int16), lengths),
            "crowd": to_list_array(multi_row_ids, lengths),
            "roster": pa.array(
                [metadata] + [None] * len(bucket_starts),
                pa.struct(dict.fromkeys(metadata, pa.list_(pa.int64()))),
            ),
        }
    )


def _iter_bucket_requests(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_rows = (1 << _ROW_BITS) - 1
    chunks = (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
    for batch_id, texts in enumerate(
        chunks, TaskContext.get().partitionId() << _BATCH_BITS
    ):
        yield _build_bucket_requests(batch_id, texts, width, buckets)


def _resolve_bucket_requests(parcels: pa.Table) -> pa.Table:
    """Resolve one bucket's requests into the bundles and shingle counts for each batch's posting lists."""
    shingles = flatten_lists(parcels["shingle"])
    counts = flatten_lists(parcels["count"])
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    frequencies = np.add.reduceat(counts[order], starts, dtype=np.int64)
    is_shared = frequencies > 1
    order, lengths = order[np.repeat(is_shared, lengths)], lengths[is_shared]

    batches = np.repeat(parcels["batch"].to_numpy(), list_lengths(parcels["shingle"]))[
        order
    ]
    first_rows = flatten_lists(parcels["first"])[order]
    multi_row_ids = flatten_lists(parcels["crowd"])[order]
    posting_ids = np.where(multi_row_ids > 0, multi_row_ids, first_rows)
    posting_hashes = splitmix64(splitmix64(batches) + posting_ids.astype(np.uint64))
    per_shingle = {
        "bundle": np.add.reduceat(posting_hashes, lengths_to_offsets(lengths)).view(
            np.int64
        ),
        "frequency": frequencies[is_shared],
        "anchor": np.minimum.reduceat(
            (batches << _ROW_BITS) + first_rows, lengths_to_offsets(lengths)
        ),
    }
    entries = {"holder": posting_ids} | {
        name: np.repeat(values, lengths) for name, values in per_shingle.items()
    }

    order = np.lexsort((entries["bundle"], batches))
    starts, weights = find_runs(batches[order], entries["bundle"][order])
    unique_indices = order[starts]
    batch_starts, lengths = find_runs(batches[unique_indices])
    columns = {
        name: to_list_array(values[unique_indices], lengths)
        for name, values in entries.items()
    }
    responses = pa.table(
        {
            "batch": batches[unique_indices][batch_starts],
            **columns,
            "weight": to_list_array(weights, lengths),
        }
    )
    return pa.concat_tables(
        [responses, parcels.select(["batch", "roster"]).drop_null()],
        promote_options="default",
    )


def _assemble_profiles(parcels: pa.Table) -> pa.Table:
    """Aggregate one batch's responses and expand its posting lists into per-document profiles."""
    metadata = {
        name: lists.values.to_numpy()
        for name, lists in parcels["roster"].drop_null()[0].items()
    }
    bundles = flatten_lists(parcels["bundle"])
    order = np.argsort(bundles)
    starts, _ = find_runs(bundles[order])
    weights = np.add.reduceat(flatten_lists(parcels["weight"])[order], starts)
    bundles, posting_ids, frequencies, anchors = (
        flatten_lists(parcels[name])[order[starts]]
        for name in ("bundle", "holder", "frequency", "anchor")
    )

    posting_sizes = metadata["holder_sizes"][posting_ids]
    rows = metadata["members"][
        concat_ranges(
            lengths_to_offsets(metadata["holder_sizes"])[posting_ids], posting_sizes
        )
    ]
    entries = np.repeat(np.arange(len(bundles)), posting_sizes)
    order = np.lexsort((frequencies[entries], rows))
    rows, entries = rows[order], entries[order]

    lengths = np.bincount(rows, minlength=len(metadata["ids"]))
    cumulative_weights = np.append(0, np.cumsum(weights[entries]))
    offsets = (metadata["sizes"] - cumulative_weights[np.cumsum(lengths)])[
        rows
    ] + cumulative_weights[:-1]
    bundle_structs = pa.StructArray.from_arrays(
        [bundles[entries], weights[entries], anchors[entries], offsets],
        ["bundle", "weight", "anchor", "offset"],
    )
    return pa.table(
        {
            "id": metadata["ids"],
            "size": metadata["sizes"],
            "bundles": to_list_array(bundle_structs, lengths),
        }
    )


def build_shingle_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return the distinct shingle count (``size``) and ``bundles``, rarest first, for each ``id`` and ``text``.

    Each bundle has an id (``bundle``), a shingle count (``weight``), the encoded position of the first document
    containing it (``anchor``), and the number of preceding shingles in this document's profile (``offset``).
    Shingles unique to the document sort first, and frequency ties are broken by bundle id.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = n_partitions * max(
        1, round(text_bytes / n_partitions / TEXT_BYTES_PER_BUCKET)
    )
    # Sort so that batch boundaries and ids are deterministic across task retries.
    requests = texts.sortWithinPartitions("id", "text").mapInArrow(
        partial(_iter_bucket_requests, width, buckets), _REQUEST_SCHEMA
    )
    # With only a few buckets per task, hash partitioning would cause skew.
    responses = (
        requests.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_resolve_bucket_requests, _RESPONSE_SCHEMA)
    )
    return responses.groupBy("batch").applyInArrow(_assemble_profiles, _PROFILE_SCHEMA)
