"""Approximate maximum inner product search with a locality-sensitive hashing (LSH) forest.

Each tree labels every vector with a random-hyperplane hash and keeps the labels sorted, so vectors that share a
prefix form a contiguous range (Bawa et al., "LSH Forest", 2005). A query descends to its longest matching prefix,
then ascends all trees together, level by level. It stops once any vector that beats its k-th best would have been
found with the target probability (Aumüller et al., "PUFFINN", 2019), so recall needs no dataset-specific tuning.

Vectors are hash-partitioned into shards by id, so duplicate vectors cannot cause skew, and each shard has its own
forest. Shards are searched in rounds of increasing size. Each round uses the scores from earlier rounds as
thresholds, so it stops deeper in the trees and returns only results that meet them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.llm.batches import flatten_lists, list_lengths, concat_ranges, find_runs
from hireledger.session import materialize

LABEL_BITS = 48
_VECTORS_PER_MATMUL = 512
_MIN_PAIRS_FOR_MATMUL = 96
# These two limits bound a task's memory, even if every query ties with every vector.
_PAIRS_PER_SEARCH = 32 << 20
_PAIRS_PER_MERGE = 1 << 19
_ROUNDING_TOLERANCE = 1e-9
_WAVE_GROWTH = 8
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow and underflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / norms, (scales * norms).ravel()


class LSHForest:
    """The LSH index of one shard. All trees share one sorted array, with the tree number in each label's high bits."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self.ids = ids
        self.vectors = vectors
        self.trees = trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], trees * LABEL_BITS)
        )
        unit_vectors, norms = _directions(vectors)
        self.shortest = float(norms.min())
        self.longest = float(norms.max())
        labels = self.labels(unit_vectors).ravel()
        order = np.argsort(labels)
        # Sentinel labels at both ends ensure that every range has two neighbours.
        self.sorted_labels = np.concatenate(
            ([0], labels[order], [(trees + 1) << LABEL_BITS])
        )
        self.rows = np.concatenate(([0], order // trees, [0])).astype(np.int32)

    def labels(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute one hash label per vector and tree."""
        label_bytes = np.zeros((len(unit_vectors), self.trees, 8), np.uint8)
        for start in range(0, len(unit_vectors), _VECTORS_PER_MATMUL):
            sign_bits = (
                unit_vectors[start : start + _VECTORS_PER_MATMUL] @ self._planes > 0
            )
            packed = np.packbits(sign_bits).reshape(
                len(sign_bits), self.trees, LABEL_BITS // 8
            )
            label_bytes[start : start + len(sign_bits), :, -LABEL_BITS // 8 :] = packed
        return label_bytes.view(">i8")[:, :, 0] + (
            np.arange(1, self.trees + 1) << LABEL_BITS
        )

    def nearest_outside(
        self, labels: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the XOR of each label with its longest prefix match outside the range ``[low, high)``."""
        return np.minimum(
            self.sorted_labels[low - 1] ^ labels, self.sorted_labels[high] ^ labels
        )

    def chance_to_miss(self, unit_scores: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on the probability of missing a vector with the given score for a unit query.

        A vector is missed if it does not share a ``depth``-bit prefix with the query in any tree.
        """
        cosines = unit_scores / np.where(unit_scores > 0, self.longest, self.shortest)
        collision_prob = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return (1 - collision_prob**depth) ** self.trees


class ForestSearch:
    """Bottom-up forest search for a batch of queries. ``thresholds`` are their k-th best scores so far, in any shard.

    A query-vector *pair* is encoded as ``query_index * num_vectors + vector_row``.
    """

    def __init__(
        self,
        forest: LSHForest,
        ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self._forest = forest
        self._ids = ids
        self._queries = queries
        self._floors = thresholds.copy()
        self._k = k
        self._directions, self._lengths = _directions(queries)
        self._best = np.empty(0, np.int64)
        self._scores = np.empty(0)
        self.scored = (ids[:, None] == forest.ids).ravel()

    def _promising(
        self, query_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs from each query's label range. Ranges with many pairs are prefiltered by matmul."""
        forest, (group_starts, group_sizes) = self._forest, find_runs(starts)
        use_matmul = group_sizes * counts[group_starts] >= _MIN_PAIRS_FOR_MATMUL
        thresholds = self._floors - _ROUNDING_TOLERANCE * self._lengths * forest.longest
        for group_start, group_size in zip(
            group_starts[use_matmul].tolist(), group_sizes[use_matmul].tolist()
        ):
            rows = forest.rows[
                starts[group_start] : starts[group_start] + counts[group_start]
            ]
            candidate_matrix = forest.vectors.take(rows, 0).T
            chunk_size = _PAIRS_PER_MERGE // len(rows) + 1
            for start in range(group_start, group_start + group_size, chunk_size):
                query_chunk = query_indices[
                    start : min(start + chunk_size, group_start + group_size)
                ]
                query_hits, vector_hits = np.nonzero(
                    self._queries.take(query_chunk, 0) @ candidate_matrix
                    >= thresholds[query_chunk, None]
                )
                yield query_chunk[query_hits] * len(forest.ids) + rows[vector_hits]
        remaining = np.flatnonzero(np.repeat(~use_matmul, group_sizes))
        for chunk in np.array_split(
            remaining, len(remaining) // _VECTORS_PER_MATMUL + 1
        ):
            rows = forest.rows[concat_ranges(starts[chunk], counts[chunk])]
            pairs = np.sort(
                np.repeat(query_indices[chunk] * len(forest.ids), counts[chunk]) + rows
            )
            yield pairs[find_runs(pairs)[0]]

    def _meet(
        self, query_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Score candidate pairs, skipping those already seen in another tree."""
        pending, num_pending = [], 0
        for pairs in self._promising(query_indices, starts, counts):
            if num_pending > _PAIRS_PER_MERGE:
                self._keep_best(np.concatenate(pending))
                pending, num_pending = [], 0
            pending.append(pairs[~self.scored[pairs]])
            self.scored[pairs], num_pending = True, num_pending + len(pending[-1])
        self._keep_best(np.concatenate(pending))

    def _keep_best(self, new_pairs: np.ndarray) -> None:
        """Merge new pairs into each query's top k and update the score thresholds.

        Scores are computed row by row so that identical vectors tie exactly.
        """
        forest, scores = self._forest, [self._scores]
        for start in range(0, len(new_pairs), _VECTORS_PER_MATMUL):
            query_indices, rows = np.divmod(
                new_pairs[start : start + _VECTORS_PER_MATMUL], len(forest.ids)
            )
            scores.append(
                np.einsum(
                    "ij,ij->i",
                    self._queries.take(query_indices, 0),
                    forest.vectors.take(rows, 0),
                )
            )
        pairs = np.append(self._best, new_pairs)
        scores = np.concatenate(scores)
        query_indices, rows = np.divmod(pairs, len(forest.ids))
        order = np.flatnonzero(scores >= self._floors[query_indices])
        order = order[
            np.lexsort((forest.ids[rows[order]], -scores[order], query_indices[order]))
        ]
        ranks = np.arange(len(order)) - np.repeat(*find_runs(query_indices[order]))
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._best, self._scores, self._floors[query_indices[kth]] = (
            pairs[top_k],
            scores[top_k],
            scores[kth],
        )

    def run(self, recall: float) -> pa.Table:
        """Return each query's top k vectors, limited to those that meet its score threshold."""
        forest = self._forest
        labels = forest.labels(self._directions).ravel()
        order = np.argsort(labels)
        labels = labels[order]
        query_indices = order // forest.trees
        low = forest.sorted_labels.searchsorted(labels)
        high = low.copy()
        is_active = np.ones(len(self._ids), bool)
        diff_bits = forest.nearest_outside(labels, low, high)
        for suffix_bits in range(int(diff_bits.min()).bit_length(), LABEL_BITS + 1):
            to_expand = np.flatnonzero(
                (diff_bits >> suffix_bits == 0) & is_active[query_indices]
            )
            prefixes = labels[to_expand] >> suffix_bits << suffix_bits
            new_low, new_high = (
                forest.sorted_labels.searchsorted(bound)
                for bound in (prefixes, prefixes + (1 << suffix_bits))
            )
            # Moving up one level extends a range by its sibling subtree, which lies entirely on one side of it.
            starts = np.where(new_low < low[to_expand], new_low, high[to_expand])
            self._meet(
                query_indices[to_expand],
                starts,
                low[to_expand] - new_low + new_high - high[to_expand],
            )
            low[to_expand], high[to_expand], diff_bits[to_expand] = (
                new_low,
                new_high,
                forest.nearest_outside(labels[to_expand], new_low, new_high),
            )
            is_active &= (
                forest.chance_to_miss(
                    self._floors / self._lengths, LABEL_BITS - suffix_bits
                )
                >= 1 - recall
            )
        query_rows, rows = np.divmod(self._best, len(forest.ids))
        return pa.table(
            [self._ids[query_rows], forest.ids[rows], self._scores],
            schema=_RESULT_SCHEMA,
        )


def _to_matrix(lists: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < list_lengths(lists)[:, None]] = flatten_lists(lists)
    return matrix


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, recall: float, trees: int, seed: int
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    dim = max(list_lengths(table["vector"]).max() for table in (shard, queries))
    forest = LSHForest(
        shard["id"].to_numpy(), _to_matrix(shard["vector"], dim), trees, seed
    )
    ids = queries["query_id"].to_numpy()
    thresholds = queries["floor"].fill_null(-math.inf).to_numpy()
    vectors = _to_matrix(queries["vector"], dim)
    batches = np.array_split(
        np.arange(len(ids)),
        min(len(ids), len(ids) * len(shard) // _PAIRS_PER_SEARCH + 1),
    )
    return pa.concat_tables(
        ForestSearch(forest, ids[batch], vectors[batch], thresholds[batch], k).run(
            recall
        )
        for batch in batches
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid ``id`` and ``vector`` rows, deduplicated by id, and the number of partitions they need."""
    vectors_df = (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .filter(
            "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    vectors_df = materialize(vectors_df)
    return vectors_df, max(1, math.ceil(vectors_df.count() / rows_per_partition))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    recall: float = 0.92,
    trees: int = 64,
    shard_rows: int = 16_384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` candidates by inner product, excluding the one with the same id.

    Returns ``query_id``, a 1-based ``rank``, the candidate's id, and ``score``, the exact inner product in double
    precision. Each true neighbour is found with probability at least ``recall``. Ties go to the smaller id. If there
    are fewer than ``k`` candidates, all are returned. A task holds about ``shard_rows`` candidates and as many queries.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, trees, shard_rows) < 1 or trees >= 1 << 14 or not 0 < recall <= 1:
        raise ValueError(
            "k, shard_rows and trees must be positive, trees under 16,384, and recall in (0, 1]"
        )
    index_df, num_shards = _prepare_vectors(
        candidates, id_column, vector_column, shard_rows
    )
    query_df, num_blocks = _prepare_vectors(
        queries, id_column, vector_column, shard_rows
    )
    index_df = index_df.withColumn("shard", _hash_partition_id("id", num_shards))
    query_df = query_df.toDF("query_id", "vector").withColumn(
        "block", _hash_partition_id("query_id", num_blocks)
    )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, recall, trees, seed)

    rank_expr = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_k_df = query_df.sparkSession.range(0).selectExpr(
        "id AS query_id", "id", "0D AS score", "0 AS rank"
    )
    first_shard = 0
    while first_shard < num_shards:
        last_shard = min(num_shards, max(1, first_shard * _WAVE_GROWTH)) - 1
        thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        shards_df = index_df.filter(F.col("shard").between(first_shard, last_shard))
        shards_df = shards_df.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        probes_df = query_df.join(thresholds_df, "query_id", "left").selectExpr(
            "*", f"explode(sequence({first_shard}, {last_shard})) AS shard"
        )
        cogrouped = shards_df.groupBy("shard", "block").cogroup(
            probes_df.groupBy("shard", "block")
        )
        matches_df = cogrouped.applyInArrow(
            search, "query_id long, id long, score double"
        )
        top_k_df = materialize(
            matches_df.unionByName(top_k_df.drop("rank"))
            .withColumn("rank", rank_expr)
            .filter(F.col("rank") <= k)
        )
        first_shard = last_shard + 1
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")
