"""Test the corpus queries and pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hireledger.llm import queries
from hireledger.llm.byte_bpe import Vocabulary
from hireledger.session import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import get_query_plan, prose
from tests.llm.test_byte_bpe import make_reference_encoder
from tests.llm.test_licenses import plain_search
from tests.llm.test_mixing import allocate_budget
from tests.llm.test_pii import plain_base_spans
from tests.llm.test_quality import LABELS_SCHEMA, junk

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def texts(data):
    return {row["doc_id"]: row["text"] for row in read_rows(data, "documents")}


def read_rows(data, table):
    return pq.read_table(f"{data}/{table}.parquet").to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_native(df, capsys):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        get_query_plan(df, capsys),
    )


def test_page_main_text(spark, data):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", page[page.index("<article>") : page.index("</article>")]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    articles = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(data, "pages")
    ]
    assert_same_rows(
        queries.page_main_text(spark, data), [(*row, len(row[2])) for row in articles]
    )


def test_near_duplicate_groups(spark, data):
    assert_matches_sql(queries.near_duplicate_groups, spark, data)


def test_token_round_trip(spark, data, texts):
    ids = dict(
        zip(texts, map(make_reference_encoder(Vocabulary.load()), texts.values()))
    )
    expected = [
        (key, len(ids[key]), sha256(" ".join(map(str, ids[key]))), sha256(texts[key]))
        for key in texts
    ]
    assert_same_rows(queries.token_round_trip(spark, data), expected)


def test_embedding_neighbours(spark, data):
    ids, vectors = map(
        np.array,
        zip(
            *(
                (row["vec_id"], row["embedding"])
                for row in read_rows(data, "embeddings")
            )
        ),
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact = {
        (key, vec_id)
        for key, row in zip(ids, scores)
        if key % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    result = queries.embedding_neighbours(spark, data)
    retrieved = {(row.query_id, row.vec_id) for row in result.collect()}
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(retrieved) == len(exact) and len(retrieved & exact) >= 0.9 * len(exact)


def test_personal_data_spans(spark, data, texts, capsys):
    def compute_expected(text):
        spans = plain_base_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    result = queries.personal_data_spans(spark, data)
    assert_native(result, capsys)
    assert_same_rows(
        result.drop("spans"),
        [(key, *compute_expected(text)) for key, text in texts.items()],
    )


def test_document_shards(spark, data, texts):
    rows = queries.document_shards(spark, data, shards=4).collect()
    assert_same_rows(
        [(row.doc_id, row.text_sha256) for row in rows],
        [(key, sha256(texts[key])) for key in texts],
    )
    assert list(Counter(row.shard for row in rows).values()) == pytest.approx(
        [len(texts) / 4] * 4, rel=0.2
    )


def test_license_labels(spark, data, texts, capsys):
    def compute_expected(text):
        count, matches = plain_search(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        return (
            count,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )

    result = queries.license_labels(spark, data)
    assert_native(result, capsys)
    assert_same_rows(
        result.drop("labels", "score"),
        [(key, *compute_expected(text)) for key, text in texts.items()],
    )


def test_source_mix(spark, data, texts):
    rows = queries.source_mix(spark, data).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row.source] += len(texts[row.doc_id].encode().split())
        sampled_sizes[row.source] += row.taken
    targets = allocate_budget(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    assert len(rows) == len(texts) and all(
        row.taken in (0, row.size, 2 * row.size) for row in rows
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(
        targets, abs=max(row.size for row in rows) / 2
    )


def test_quality_scores(spark, data):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data, "labels")}
    rows = queries.quality_scores(spark, data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_each_pipeline_stage_handles_edge_case_rows(spark, tmp_path):
    texts = {
        doc_id: prose(80, doc_id) if doc_id % 4 else junk(80, doc_id)
        for doc_id in range(400)
    }
    texts |= {
        1001: texts[1],
        1002: texts[2] + " The end.",
        1003: prose(90, 1003) + " Ask made.up@example.org now.",
    }
    rows = [
        (key, text, None, ["a", "b", None][key % 3], None)
        for key, text in texts.items()
    ]
    edge_cases = [
        rows[3],
        (2000, None, None, None, None),
        (2001, "", "en", "a", 0),
        (None, prose(80, 999), "en", "a", 1),
    ]
    labels = spark.createDataFrame(
        [(key, min(key % 4, 1)) for key in range(400)], LABELS_SCHEMA
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([*rows, *edge_cases], DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS score", "7 AS _score", "7 AS size"
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in output if row.doc_id not in (2000, 2001))
        for name, output in outputs.items()
    }

    prose_ids = [key for key in range(400) if key % 4]
    assert ids["quality"] == Counter([*prose_ids, 3, 1001, 1002, 1003, None])
    assert ids["near_duplicates"] == ids["pii"] == Counter([*prose_ids, 1003, None])
    redacted = [
        row for row in outputs["pii"] if row.text != texts.get(row.doc_id, row.text)
    ]
    assert [(row.text[-16:], row.n_chars - len(row.text)) for row in redacted] == [
        ("Ask <EMAIL> now.", 0)
    ]
    assert ids["mixing"].total() == pytest.approx(1.5 * ids["pii"].total(), abs=5)
    assert {(row.score, row["_score"], row.size) for row in outputs["mixing"]} == {
        (7, 7, 7)
    }
    decoded = [(row.doc_id, row.decoded_sha256) for row in outputs["byte_bpe"]]
    assert_same_rows(
        decoded, [(row.doc_id, sha256(row.text or "")) for row in outputs["mixing"]]
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
