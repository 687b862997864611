"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of a prime number of slots, and shards take turns claiming their next free slot
(Eisenbud et al., "Maglev", 2016). Slot counts of equally weighted shards differ by at most one, and adding or removing
a shard reassigns few rows between the others. Assigning a row takes one hash and one lookup, with no shuffle.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.expressions import constant_array, unique_column_name

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table. Shards are balanced to within 1% given at least 100 slots each.
MAX_SLOTS = 1_048_583


def _slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Generate a shard's slot preference order. ``n_slots`` is prime, so any step size visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    step = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + i * step) % n_slots for i in range(n_slots))


def build_lookup_table(
    shards: Sequence[str] | Mapping[str, float], n_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Build the slot-to-shard lookup table, allocating slots in proportion to the shard weights if given.

    Ties are broken by shard name, so the result does not depend on input order.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % divisor == 0 for divisor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(weights) <= n_slots or not all(
        name and 0 < weight < math.inf for name, weight in weights.items()
    ):
        raise ValueError(
            "there must be from one shard to one per slot, each with a name and a positive weight"
        )
    permutations = {shard: _slot_permutation(shard, n_slots) for shard in weights}
    heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    slot_to_shard = [""] * n_slots
    for _ in range(n_slots):
        _, shard, n_assigned = heap[0]
        slot_to_shard[
            next(slot for slot in permutations[shard] if not slot_to_shard[slot])
        ] = shard
        heapq.heapreplace(
            heap, ((n_assigned + 1) / weights[shard], shard, n_assigned + 1)
        )
    return slot_to_shard


def assign_shards(
    docs: DataFrame, lookup: Sequence[str], key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``slot``, hashed from its ``key`` columns, and the matching ``shard`` from the lookup table.

    Rows with equal keys, including duplicates and null keys, go to the same shard. Other columns pass through
    whatever their size; existing ``slot`` and ``shard`` columns are overwritten. Empty input gives empty output.
    """
    if not 0 < len(lookup) <= MAX_SLOTS:
        raise ValueError(f"a table has from 1 to {MAX_SLOTS} slots")
    shard_names = sorted(set(lookup))
    shard_ids = {name: index for index, name in enumerate(shard_names)}
    slot_col = unique_column_name(docs, "slot")
    shard_col = unique_column_name(docs, "shard")
    shard_id = constant_array(map(shard_ids.get, lookup), "int")[F.col("id")]
    lookup_df = docs.sparkSession.range(len(lookup), numPartitions=1).select(
        F.col("id").alias(slot_col), shard_id.alias(shard_col)
    )
    joined = docs.join(
        F.broadcast(lookup_df),
        F.pmod(F.xxhash64(*key), F.lit(len(lookup))) == F.col(slot_col),
    )
    shard_name = constant_array(shard_names, "string")[F.col(shard_col)]
    return joined.withColumns({"slot": F.col(slot_col), "shard": shard_name}).drop(
        slot_col, shard_col
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet partitioned by ``shard``, then read them back.

    ``path`` must not exist. Adaptive query execution splits large shards across tasks and files, so a skewed key
    does not cause stragglers. Empty shards get no ``shard=NAME`` directory.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
