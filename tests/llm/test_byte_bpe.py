"""Test the backtracking BPE encoder against tiktoken's rank-based merging, and check lossless round trips."""

import itertools
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hireledger.llm.byte_bpe import SPLIT_PATTERN, Codec, Vocabulary, decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

BYTES = {bytes([byte]): byte for byte in range(256)}
HARD_TEXTS = [
    "a" * 5001,
    " " * 3000 + "x",
    "=" * 777 + "-" * 333,
    "\n\n\n \r\n\t\x1c\x85  it's  we'LL 1234567890 ½²",
    "<|endoftext|>",
    "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=4000)),
    "".join(map(chr, range(0x800))),
    prose(3000, 1),
]


def make_reference_encoder(vocabulary):
    ranks = {
        token.encode("latin-1"): rank
        for rank, token in enumerate(vocabulary.tokens)
        if token
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_public_vocabularies(file):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encoder = Codec(vocabulary)
    reference_encode = make_reference_encoder(vocabulary)
    assert encoder.encode(pa.array(HARD_TEXTS)).to_pylist() == [
        reference_encode(text) for text in HARD_TEXTS
    ]

    @given(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("theino '\n.1", max_size=80)
    )
    @settings(max_examples=300, deadline=None, derandomize=True)
    def assert_matches_reference(text):
        assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]

    assert_matches_reference()


def test_ties_and_backtracking_with_small_vocabulary():
    merges = [b"aa", b"ba", b"ab", b"aaaa", b"baa", b"bb", b"baba", b"aab"]
    vocabulary = Vocabulary.from_ranks(
        BYTES | {token: 256 + rank for rank, token in enumerate(merges)}
    )
    texts = [
        "".join(letters)
        for length in range(11)
        for letters in itertools.product("ab", repeat=length)
    ]
    assert Codec(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts)
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTES | {b"abc": 256}])
def test_rejects_invalid_bpe_vocabulary(ranks):
    with pytest.raises(ValueError):
        Vocabulary.from_ranks(ranks)


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "one", "ab" * 300_000]
    docs_df = documents(spark, texts, ["token_ids", "decoded", "extra"])
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns
    assert collect_by_doc_id(result_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    partial_utf8_id = vocabulary.tokens.index("\xc3")
    id_lists = [[], [partial_utf8_id], None, [0, None], [-1], [len(vocabulary.tokens)]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert collect_by_doc_id(decode(ids_df, vocabulary), "decoded") == [
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
