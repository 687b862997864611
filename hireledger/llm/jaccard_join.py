"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sets that meet the threshold must share a shingle in their *prefixes*
(their first few shingles). A pair is therefore verified only if its prefixes overlap under every ordering
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The first ordering is rarest first
and determines which documents are compared in the same task. The others are pseudorandom permutations of it.

Pairs are never shuffled. Each task verifies its pairs and returns a link count per document, plus only the edges
needed to preserve connectivity. Unless link counts are requested, documents already known to be in the same component
are not compared. A large group of near duplicates is first compared with its few most central members, and only the
documents that match none of them are compared with the whole group.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.llm.batches import list_lengths, splitmix64, lengths_to_offsets
from hireledger.llm.expressions import text_of, unique_column_name
from hireledger.llm.shingle_profiles import build_shingle_profiles
from hireledger.operators.graph import connected_components
from hireledger.operators.skew import lookup_join
from hireledger.session import materialize

# A document with many bundles counts as multiple rows towards the tile size.
_BUNDLES_PER_ROW = 512
_NODE_COLUMNS = ("twin", "node", "copies", "size", "bundles")
_LINK_SCHEMA = pa.schema(
    {"twin": pa.string(), "node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)
_SHARED_SHINGLES = "size - get(bundles, 0).offset"
_COLUMNS_PER_MATMUL = 2048
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Tile:
    """Shingle profiles of the documents compared in one task, flattened to one entry per row and bundle."""

    sizes: np.ndarray
    rows: np.ndarray
    bundles: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, profiles: pa.Table) -> "Tile":
        rows = np.repeat(np.arange(len(profiles)), list_lengths(profiles["bundles"]))
        fields = pc.list_flatten(profiles["bundles"]).flatten()
        return cls(
            profiles["size"].to_numpy(), rows, *(field.to_numpy() for field in fields)
        )

    def prefixes(self, order: int, threshold: Fraction) -> np.ndarray:
        """Return a mask of each row's prefix entries. Order 0 is rarest first; unshared shingles always sort first."""
        offsets = self.offsets
        if order:
            permutation = np.lexsort((splitmix64(self.bundles ^ order), self.rows))
            offsets = np.empty_like(offsets)
            offsets[permutation] = (
                lengths_to_offsets(self.weights[permutation])
                + self.offsets
                - lengths_to_offsets(self.weights)
            )
        sizes = self.sizes[self.rows]
        return _meets_threshold(sizes - offsets, sizes, threshold)

    def overlaps(
        self, left: np.ndarray, right: np.ndarray, entry_mask: np.ndarray
    ) -> np.ndarray:
        """Count the shingles shared by each pair of left and right rows, using only the entries in ``entry_mask``."""
        rows = self.rows[entry_mask]
        weights = self.weights[entry_mask]
        bundle_ids, columns = np.unique(self.bundles[entry_mask], return_inverse=True)
        overlap = np.zeros((len(left), len(right)))
        for start in range(0, len(bundle_ids), _COLUMNS_PER_MATMUL):
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_MATMUL)
            weight_matrix = np.zeros(
                (len(self.sizes), min(_COLUMNS_PER_MATMUL, len(bundle_ids) - start))
            )
            weight_matrix[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
            overlap += weight_matrix[left] @ np.sign(weight_matrix[right]).T
        return overlap.astype(np.int64)

    def candidates(
        self,
        left: np.ndarray,
        right: np.ndarray,
        block: int,
        orders: int,
        threshold: Fraction,
    ) -> np.ndarray:
        """Return a mask of pairs that pass the length filter and all prefix filters and share no earlier block."""
        left_sizes = self.sizes[left, None]
        right_sizes = self.sizes[right]
        mask = _meets_threshold(
            np.minimum(left_sizes, right_sizes),
            np.maximum(left_sizes, right_sizes),
            threshold,
        )
        in_rarest_prefix = self.prefixes(0, threshold)
        mask &= (
            self.overlaps(left, right, in_rarest_prefix & (self.anchors == block)) > 0
        )
        mask &= (
            self.overlaps(left, right, in_rarest_prefix & (self.anchors < block)) == 0
        )
        for order in range(1, orders):
            if mask.any():
                mask &= self.overlaps(left, right, self.prefixes(order, threshold)) > 0
        return mask

    def verified(
        self, src: np.ndarray, dst: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the row pairs whose exact Jaccard similarity meets the threshold."""
        (left, left_idx), (right, right_idx) = np.unique(
            src, return_inverse=True
        ), np.unique(dst, return_inverse=True)
        row_mask = np.zeros(len(self.sizes), bool)
        row_mask[left] = row_mask[right] = True
        overlap = self.overlaps(left, right, row_mask[self.rows])[left_idx, right_idx]
        return _meets_threshold(
            overlap, self.sizes[src] + self.sizes[dst] - overlap, threshold
        )


def _meets_threshold(
    count: Column | np.ndarray, total: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    return count * threshold.denominator >= total * threshold.numerator


def _find_component_roots(
    num_rows: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete the job's shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _assign_prefix_blocks(
    nodes: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Assign each node to the ``block`` of every bundle in its rarest-first prefix, and to a ``part`` of that block.

    The blocking key is the bundle's anchor. Most bundles in a near-duplicate group share an anchor, so each member is
    replicated two or three times rather than once per shingle. Part 0 holds the most central members, which have the
    lowest share of unique text and therefore the most matches.
    """
    size = F.col("size")
    shared_count = F.expr(_SHARED_SHINGLES)
    load = F.col("load")
    prefix = F.filter(
        "bundles",
        lambda bundle: _meets_threshold(size - bundle.offset, size, threshold),
    )
    members = nodes.withColumns(
        {
            "load": F.ceil(F.size("bundles") / _BUNDLES_PER_ROW),
            "centrality": F.struct(shared_count / size, "twin"),
        }
    ).withColumn("block", F.explode(F.array_distinct(prefix.anchor)))
    centrality_window = Window.partitionBy("block").orderBy(F.desc("centrality"))
    core_stats = (
        members.withColumn("place", F.row_number().over(centrality_window))
        .filter(F.col("place") <= tile_rows)
        .withColumn("load_before", F.sum(load).over(centrality_window) - load)
        .filter(F.col("load_before") < tile_rows)
        .groupBy("block")
        .agg(F.min("centrality").alias("least_central"), F.sum(load).alias("core_load"))
    )
    large_blocks = materialize(
        members.groupBy("block")
        .agg(
            F.count("*").alias("rows"),
            F.sum(load).alias("load"),
            F.min(size).alias("smallest"),
        )
        .filter(load > tile_rows)
        .join(core_stats, "block")
        .withColumn(
            "parts", F.expr(f"least(rows, 1 + ceil((load - core_load) / {tile_rows}))")
        )
        .select("block", "smallest", "least_central", "parts")
    )
    return (
        lookup_join(members, large_blocks, "block", "left")
        .fillna({"parts": 1})
        .filter(
            _meets_threshold(
                shared_count,
                size + F.greatest("smallest", shared_count) - shared_count,
                threshold,
            )
        )
        .withColumn(
            "part",
            F.expr(
                "IF(centrality < least_central, 1 + pmod(xxhash64(twin), parts - 1), 0)"
            ),
        )
    )


def _repartition_blocks(
    members: DataFrame, roots: DataFrame, tile_rows: int
) -> DataFrame:
    """Repartition each block so that only members outside its largest known component are in ``active`` parts."""
    labelled_members = members.join(roots, "node", "left").withColumn(
        "node", F.coalesce("root", "node")
    )
    labelled_members = materialize(
        labelled_members.select("block", "load", *_NODE_COLUMNS)
    )
    block_stats = (
        labelled_members.groupBy("block", "node")
        .agg(F.sum("load").alias("load"))
        .groupBy("block")
        .agg(
            F.expr("max(struct(load, node)) AS most"),
            F.expr("sum(load) - max(load) AS rest"),
        )
        .filter("rest > 0")
        .selectExpr(
            "block",
            "most",
            f"ceil(rest / {tile_rows}) AS active",
            f"ceil(most.load / {tile_rows}) AS idle",
        )
    )
    part = F.expr(
        "IF(node = most.node, active + pmod(xxhash64(twin), idle), pmod(xxhash64(twin), active))"
    )
    return lookup_join(labelled_members, block_stats, "block").withColumns(
        {"part": part, "parts": F.expr("active + idle")}
    )


def _compare_tiles(members: DataFrame, threshold: Fraction, orders: int) -> DataFrame:
    """Compare the first ``active`` parts of each block with all its parts, one *tile* (pair of parts) at a time.

    Returns one row per tile and matched node, with its match count (``links``) and smallest reachable node (``root``).
    """

    def compare_tile(key: tuple[pa.Scalar, ...], profiles: pa.Table) -> pa.Table:
        if len(profiles) < 2:
            return _LINK_SCHEMA.empty_table()
        block, left_part, right_part = (value.as_py() for value in key)
        profiles = profiles.take(np.argsort(profiles["node"].to_numpy()))
        parts = profiles["part"].to_numpy()
        copies = profiles["copies"].to_numpy()
        left = np.flatnonzero(parts == left_part)
        right = np.flatnonzero(parts == right_part)
        tile = Tile.of(profiles)
        is_candidate = tile.candidates(left, right, block, orders, threshold)
        left_idx, right_idx = np.nonzero(
            np.triu(is_candidate, 1) if left_part == right_part else is_candidate
        )
        is_match = tile.verified(left[left_idx], right[right_idx], threshold)
        src = left[left_idx[is_match]]
        dst = right[right_idx[is_match]]
        link_counts = np.bincount(
            np.append(src, dst), copies[np.append(dst, src)], len(copies)
        ).astype(np.int64)
        roots = profiles["node"].take(_find_component_roots(len(copies), src, dst))
        return pa.table(
            [profiles["twin"], profiles["node"], roots, link_counts],
            schema=_LINK_SCHEMA,
        ).take(np.flatnonzero(link_counts))

    tiles = members.selectExpr(
        "*", "explode(sequence(0, IF(part < active, parts, active) - 1)) AS other"
    ).selectExpr(
        "block",
        "least(part, other) AS low",
        "greatest(part, other) AS high",
        "part",
        *_NODE_COLUMNS,
    )
    by_tile = tiles.groupBy("block", "low", "high")
    return materialize(
        by_tile.applyInArrow(
            compare_tile, "twin string, node long, root long, links long"
        )
    )


def _find_components(
    nodes: DataFrame,
    threshold: Fraction,
    orders: int,
    tile_rows: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return link counts by profile hash (``twin``) and each non-root node's ``root``, the minimum of its component.

    Unless ``count_links`` is set, the first pass compares each block with its first part only. This covers small blocks
    entirely and connects most of a large block. A second pass compares the remaining members with all the others.
    """
    members = _assign_prefix_blocks(nodes, threshold, tile_rows)
    links = _compare_tiles(
        members.withColumn("active", F.col("parts") if count_links else F.lit(1)),
        threshold,
        orders,
    )
    roots = connected_components(links.select("node", "root"))
    if count_links:
        return links, roots
    extra_links = _compare_tiles(
        _repartition_blocks(members.filter("part > 0"), roots, tile_rows),
        threshold,
        orders,
    )
    if not extra_links.filter("node != root").isEmpty():
        roots = connected_components(
            roots.unionByName(extra_links.select("node", "root"))
        )
    return links.unionByName(extra_links), roots


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    *,
    count_links: bool = False,
    orders: int = 3,
    tile_rows: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents by linking pairs whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: its integer id, ``n_shingles`` and ``component_id``, the smallest id in its connected
    component (possibly its own). ``count_links`` adds ``n_links``, at the cost of verifying every pair in a group. Text
    is tokenized on ASCII whitespace, with only A-Z lowercased. Shingles are compared by 64-bit hash. ``orders`` and
    ``tile_rows`` affect performance only, not the result.

    Text with fewer than ``shingle_size`` words yields one shingle. Null or blank text yields none and never matches.
    Long text is not truncated. The threshold is inclusive. Duplicate rows each produce a row and count as copies.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < min_similarity <= 1 or min(shingle_size, orders, tile_rows) < 1:
        raise ValueError(
            "threshold must be in (0, 1], and width, orders and tile_rows must be positive"
        )
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text")
    )
    size = F.col("size")
    shared_count = F.expr(_SHARED_SHINGLES)

    # A document whose prefix has only unshared shingles cannot match. Among the rest, documents with the same size and
    # bundles (e.g. exact duplicates or filled-in templates) have the same matches, so they share a profile hash
    # (``twin``) and are collapsed into one node.
    can_match = _meets_threshold(shared_count, size, min_similarity)
    profiles = _materialize_with_shuffle_cleanup(
        build_shingle_profiles(texts.filter("id IS NOT NULL"), shingle_size).select(
            "id",
            "size",
            F.when(
                can_match,
                F.md5(F.concat(F.array(size), "bundles.bundle").cast("string")),
            ).alias("twin"),
            F.when(can_match, F.col("bundles")).alias("bundles"),
        )
    )
    candidates = profiles.filter("twin IS NOT NULL")
    nodes = materialize(
        candidates.groupBy("twin", "size", "bundles").agg(
            F.min("id").alias("node"), F.count("*").alias("copies")
        )
    )
    links, roots = _find_components(
        nodes, min_similarity, orders, tile_rows, count_links
    )

    intra_node_links = F.when(
        _meets_threshold(shared_count, 2 * size - shared_count, min_similarity),
        F.col("copies") - 1,
    ).otherwise(0)
    matched_nodes = (
        nodes.select("twin", "node", intra_node_links.alias("links"))
        .unionByName(links.select("twin", "links"), allowMissingColumns=True)
        .groupBy("twin")
        .agg(F.min("node").alias("node"), F.sum("links").alias("links"))
        .filter("links > 0")
        .join(roots, "node", "left")
    )
    groups = (
        lookup_join(candidates.drop("bundles"), matched_nodes, "twin", "left")
        .unionByName(
            profiles.filter("twin IS NULL").drop("bundles"), allowMissingColumns=True
        )
        .selectExpr("id", "size", "coalesce(root, node, id)", "coalesce(links, 0)")
        .toDF(id_column, "n_shingles", "component_id", "n_links")
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows that share an id are kept or dropped together, and are deduplicated on id and text. Null and blank texts are
    never treated as near duplicates. Rows with a null id are kept once per distinct text. Empty input returns no rows.

    Rows with a unique id are only joined to a materialized id list, which Spark broadcasts if it is small enough and
    otherwise joins by splitting skewed partitions. Rows with a null or duplicate id are partitioned by text as well as
    id to avoid skew on a single id.
    """
    groups = find_near_duplicate_groups(
        docs, threshold, shingle_size, id_column=id_column, text_column=text_column
    )
    doc_id = F.col(id_column)
    join_key = unique_column_name(docs, "listed_id")
    rank_column = unique_column_name(docs, "turn")
    flagged_ids = materialize(
        groups.groupBy(doc_id.alias(join_key))
        .agg(
            F.max(doc_id != F.col("component_id")).alias("surplus"),
            F.count("*").alias("rows"),
        )
        .filter("surplus OR rows > 1")
    )
    repeated_ids = materialize(flagged_ids.filter("NOT surplus").select(join_key))
    id_matches = doc_id == F.col(join_key)
    unique_docs = docs.filter(doc_id.isNotNull()).join(
        flagged_ids.select(join_key), id_matches, "left_anti"
    )
    docs_to_dedup = docs.join(repeated_ids, id_matches, "left_semi").union(
        docs.filter(doc_id.isNull())
    )
    dedup_window = Window.partitionBy(id_column, text_column).orderBy(id_column)
    return unique_docs.union(
        docs_to_dedup.withColumn(rank_column, F.row_number().over(dedup_window))
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )
