"""Synthetic texts and document DataFrames for the corpus tests, with optional columns to test name collisions."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ün ée".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no break \x1c \x00 İK",
    "😀 é 漢字 😀",
]


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate sentences of synthetic words mixed with a few English stop words."""
    rng, sentences = random.Random(seed), []
    remaining_words = [
        rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else word
        for word in words(count, seed)
    ]
    while remaining_words:
        length = rng.randint(4, 14)
        sentences.append(
            " ".join(remaining_words[:length]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        remaining_words = remaining_words[length:]
    return "".join(sentences).strip()


def documents(
    spark: SparkSession, rows: Iterable, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame from texts (numbered from 0) or (id, text) pairs. ``extra_columns`` are set to "kept"."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(pairs, 3), "doc_id long, text string"
    )
    return df.withColumns({name: F.lit("kept") for name in extra_columns})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
