"""Mix sources to target weights using per-source hash thresholds, computed without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from documents whose hash
is below a threshold. To find the threshold, word counts are summed by source and hash bucket, and only the bucket where
the running total crosses the target is split further. A larger budget only raises thresholds, so its mix is a superset
of the mix for any smaller budget.

No single task has to process an entire source or the full list of sources. Histograms use partial aggregation, and the
thresholds are a materialized table with one row per source, which Spark broadcasts if it is small enough and otherwise
joins with skewed partitions split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.llm.expressions import constant_array, text_of, unique_column_name
from hireledger.session import drop_materialized, materialize, observe

HASH_BITS = 60
BUCKET_BITS = 12
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(source.cast("string").alias("name"))


def _solve_words_per_weight(sources_df: DataFrame, target_words: float) -> float:
    """Solve for the words per unit of ``weight`` at which the sources, each limited to its ``cap``, total ``target_words``.

    Each pass sums the sources that have reached their cap and distributes the remainder among the others. This is
    Newton's method, so the number of passes is logarithmic in the words and weights, regardless of the source count.
    """
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or capped_count <= prev_capped_count:
            return words_per_weight
        words_per_weight = (target_words - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _allocate_budgets(
    sources_df: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` per ``budget``: its weight times a shared scale factor, limited to its cap."""
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    caps_df, observation = observe(
        sources_df.withColumn("cap", cap), words=F.expr("coalesce(sum(source_size), 0)")
    )
    caps_df = materialize(caps_df)
    budget_scales = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(
                _solve_words_per_weight(caps_df, budget * observation.get["words"])
            ).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    return caps_df.select("*", F.inline(F.array(*budget_scales))).selectExpr(
        "key", "budget", "source_size", "least(cap, weight * level) AS target"
    )


def _refine_boundary_buckets(
    doc_stats_df: DataFrame, boundaries_df: DataFrame, remaining_bits: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where the running word count first exceeds ``missing``."""
    next_remaining_bits = remaining_bits - BUCKET_BITS
    bucketed_df = doc_stats_df.withColumn(
        "bucket", F.shiftright("hash", remaining_bits)
    )
    histogram_df = (
        bucketed_df.join(boundaries_df.drop("words", "settled"), ["key", "bucket"])
        .groupBy(
            "key",
            "goal",
            "missing",
            F.shiftright("hash", next_remaining_bits).alias("bucket"),
        )
        .agg(
            F.sum("size").alias("words"),
            (F.min("hash") == F.max("hash")).alias("settled"),
        )
    )
    cumulative_window = (
        Window.partitionBy("key", "goal")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_words = (
        F.col("missing") - F.sum("words").over(cumulative_window) + F.col("words")
    )
    return histogram_df.withColumn("missing", remaining_words).filter(
        "missing >= 0 AND missing < words"
    )


@dataclass(frozen=True)
class Mixer:
    """Plans and applies source mixes. Documents are sampled by a hash of ``seed``, their id and their text."""

    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def _measures(self) -> list[Column]:
        text = text_of(self.text_column)
        return [
            _source_key(F.col(self.source_column)).alias("key"),
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), self.id_column, text), 64 - HASH_BITS
            ).alias("hash"),
        ]

    def plan(
        self,
        docs_df: DataFrame,
        weights_df: DataFrame,
        budgets: Sequence[float],
        max_epochs: float,
    ) -> DataFrame:
        """Return one row per ``source`` and ``budget`` with ``source_size``, ``target``, full ``epochs`` and ``threshold``.

        ``weights_df`` has the columns ``source`` and ``weight``. A budget is a multiple of the total word count and is
        allocated by weight. No target exceeds ``max_epochs`` times its source's size; the excess is redistributed among
        the other sources. The sampled word count is within half a document of the target, counting rows with the same
        id and text as one document.

        Null is treated as a regular source. A source with no words or no positive weight has a target of 0.
        Multiple weights for the same source are summed. Empty input returns an empty plan.
        """
        if not budgets or min(budgets) < 0 or max_epochs < 0:
            raise ValueError(
                "there must be a budget, and neither budgets nor max_epochs may be negative"
            )
        doc_stats_df = materialize(docs_df.select(self._measures()))
        positive_weights_df = weights_df.filter("weight > 0").select(
            _source_key(F.col("source")).alias("key"), "weight"
        )
        sources_df = (
            doc_stats_df.unionByName(positive_weights_df, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.sum("size").alias("source_size"),
                F.expr("coalesce(double(sum(weight)), 0) AS weight"),
            )
            .filter("source_size IS NOT NULL")
        )
        targets_df = (
            _allocate_budgets(sources_df, budgets, max_epochs)
            .withColumn("epochs", F.expr("floor(target) div greatest(source_size, 1)"))
            .selectExpr(
                "key",
                "struct(budget, source_size, target, epochs) AS goal",
                "target - epochs * source_size AS missing",
                "0L AS bucket",
            )
        )
        boundaries_df = targets_df
        remaining_bits = HASH_BITS
        unresolved = True
        while unresolved:
            refined_df, observation = observe(
                _refine_boundary_buckets(doc_stats_df, boundaries_df, remaining_bits),
                unsettled=F.count_if(~F.col("settled")),
            )
            boundaries_df = materialize(refined_df)
            remaining_bits = remaining_bits - BUCKET_BITS
            unresolved = observation.get["unsettled"]
        drop_materialized(doc_stats_df)
        # Include the one document left in a boundary bucket if that brings the total closer to the target.
        threshold_expr = f"shiftleft(bucket + IF(2 * missing >= words, 1, 0), {remaining_bits}) AS threshold"
        empty_sources_df = targets_df.filter("goal.source_size = 0").selectExpr(
            "key", "goal", "0L AS threshold"
        )
        thresholds_df = boundaries_df.selectExpr(
            "key", "goal", threshold_expr
        ).unionByName(empty_sources_df)
        return thresholds_df.selectExpr("key.name AS source", "goal.*", "threshold")

    def with_copies(
        self, docs_df: DataFrame, plan_df: DataFrame, budget: float, output: str = "mix"
    ) -> DataFrame:
        """Add a struct column with ``size``, ``source_size``, ``target`` and the number of ``copies`` for ``budget``.

        ``size`` is the word count of the full text. Null or empty text has no words and is included only in full
        epochs. Duplicate rows get the same number of copies. Sources missing from the plan get none. An existing
        ``output`` column is overwritten.
        """
        budget_plan_df = plan_df.filter(F.col("budget") == float(budget)).withColumn(
            "key", _source_key(F.col("source"))
        )
        # Nest the document's columns in a struct to avoid name collisions with the plan's columns.
        doc_stats_df = docs_df.select(F.struct("*").alias("doc"), *self._measures())
        copies = F.expr(
            "coalesce(epochs + IF(size > 0 AND hash < threshold, 1, 0), 0) AS copies"
        )
        temp_column = unique_column_name(docs_df, "mix")
        return (
            doc_stats_df.join(budget_plan_df, "key", "left")
            .select(
                "doc.*",
                F.struct("size", "source_size", "target", copies).alias(temp_column),
            )
            .withColumn(output, F.col(temp_column))
            .drop(temp_column)
        )

    def mix(self, docs_df: DataFrame, plan_df: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus: each row of ``docs_df``, unchanged, repeated by its copy count from ``with_copies``."""
        temp_column = unique_column_name(docs_df, "copies")
        repeats = F.explode(
            F.array_repeat(F.lit(True), F.col(temp_column).copies.cast("int"))
        )
        return (
            self.with_copies(docs_df, plan_df, budget, temp_column)
            .withColumn(temp_column, repeats)
            .drop(temp_column)
        )


def cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` to sources round-robin, in code point order with nulls last.

    Sources are numbered within range partitions, one per shuffle partition. Only the partition sizes are collected.
    """
    sort_order = F.asc_nulls_last("source")
    sources_df = docs_df.select(
        F.col(source_column).cast("string").alias("source")
    ).distinct()
    partitioned_df = materialize(
        sources_df.repartitionByRange(sort_order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    local_index = (
        F.row_number().over(Window.partitionBy("range").orderBy(sort_order)) - 1
    )
    cycle_index = (constant_array(offsets, "long")[F.col("range")] + local_index) % len(
        weight_cycle
    )
    return partitioned_df.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[
            cycle_index.cast("int")
        ].alias("weight"),
    )
