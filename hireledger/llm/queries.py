"""Run each corpus operator on a data directory with production settings and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm import byte_bpe
from hireledger.llm.hash_forest import nearest_neighbours
from hireledger.llm.jaccard_join import find_near_duplicate_groups
from hireledger.llm.licenses import scan_licenses
from hireledger.llm.main_text import extract_main_text, fit_block_classifier
from hireledger.llm.mixing import Mixer, cyclic_weights
from hireledger.llm.pii import find_personal_data, fit_span_classifier
from hireledger.llm.pii_labelers import BASE_CHECKS
from hireledger.llm.quality import fit_quality_model, score_quality
from hireledger.llm.sharding import assign_shards, build_lookup_table, write_shards
from hireledger.session import make_scratch_path

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from the data directory."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return the quality labels, excluding the holdout set."""
    return read_corpus_table(spark, data, "labels").filter(~is_held_out())


def plan_mix(mixer: Mixer, docs: DataFrame) -> DataFrame:
    """Plan the production mix: 150% of the corpus word count, with at most two epochs per source."""
    return mixer.plan(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )


def round_trip(docs: DataFrame, vocabulary: byte_bpe.Vocabulary) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 digests of the ids and the decoded bytes."""
    return (
        byte_bpe.encode_and_decode(docs, vocabulary)
        .select("doc_id", "tokens.*")
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
            ).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "token_ids",
        )
    )


def page_main_text(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = read_corpus_table(spark, data, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data, "documents"))


def token_round_trip(
    spark: SparkSession, data: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests used to verify encoding and decoding."""
    docs = read_corpus_table(spark, data, "documents")
    return round_trip(docs, byte_bpe.Vocabulary.load(ranks_path)).drop("token_ids")


def embedding_neighbours(
    spark: SparkSession, data: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the ``k`` nearest other vectors for each vector whose id is a multiple of ``query_stride``."""
    vectors = read_corpus_table(spark, data, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k
    )


def personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_CHECKS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_shards(
    spark: SparkSession, data: str, shards: int = 128, output_path: str | None = None
) -> DataFrame:
    """Write documents as shards, by default under the shared scratch directory, and return a manifest."""
    slot_to_shard = build_lookup_table([f"s{index:05d}" for index in range(shards)])
    sharded = assign_shards(read_corpus_table(spark, data, "documents"), slot_to_shard)
    return write_shards(
        sharded, output_path or make_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        "shard",
        "slot",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def license_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and highest span score."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")

    base_spans = F.filter("spans", lambda span: span.base)
    return scan_licenses(read_corpus_table(spark, data, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.start).cast("long").alias("first_word"),
        F.array_max(base_spans.start).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, with its source's size and target."""
    docs = read_corpus_table(spark, data, "documents").select(
        "doc_id", "text", "source"
    )
    mixer = Mixer()
    return mixer.with_copies(docs, plan_mix(mixer, docs), MIX_BUDGET).selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
        "source",
        "mix.copies",
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data, "documents")
    scored = score_quality(docs, fit_quality_model(docs, training_labels(spark, data)))
    prediction = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )
