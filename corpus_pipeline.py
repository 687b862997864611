"""Convert raw documents to token ids: quality filtering, deduplication, PII redaction, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm import queries
from hireledger.llm.byte_bpe import Vocabulary
from hireledger.llm.expressions import unique_column_name
from hireledger.llm.jaccard_join import drop_near_duplicates
from hireledger.llm.mixing import Mixer
from hireledger.llm.pii import fit_span_classifier, redact
from hireledger.llm.quality import fit_quality_model, score_quality
from hireledger.session import build_session, drop_materialized, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7, using a model trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. With no labels, all rows are kept.
    """
    model = fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, output=score_col)
        .filter(F.col(score_col) >= queries.QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. Null text stays null."""
    return redact(docs, fit_span_classifier(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampling adds rows with the same id.

    A null source is treated as its own source, and null or empty text counts as zero words.
    """
    mixer = Mixer()
    return mixer.mix(docs, queries.plan_mix(mixer, docs), queries.MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with hashes of the ids and of the decoded text. Null text produces no tokens."""
    return queries.round_trip(docs, Vocabulary.load())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared directory and deleted once the next output is written, so that
    directory never holds more than two copies of the corpus.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
