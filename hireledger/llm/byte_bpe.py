"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

Merging by rank produces the only tokenization in which every pair of adjacent tokens is *compatible*: encoding their
concatenated bytes yields the same two tokens. The encoder therefore takes the longest match at each position, tries
shorter ones while the match is incompatible with the previous token, and backtracks if none fits. No position is
entered twice (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

import base64
import os
from array import array
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.batches import list_lengths, to_list_array, with_arrow_column
from hireledger.llm.expressions import text_of

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Size limits for the vocabulary and the two caches that every task holds in memory.
MAX_TOKENS = 1 << 20
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens as Latin-1 strings indexed by id, and the merge pair that forms each one. Unused ids map to None."""

    tokens: list[str | None]
    halves: dict[int, tuple[int, int]]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary with ranks as ids. All 256 bytes must be tokens; merges must rank after their parts."""
        ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in ids for byte in range(256)) or not all(
            0 <= rank < MAX_TOKENS for rank in ids.values()
        ):
            raise ValueError(
                f"a vocabulary needs a token for every byte, and ranks from 0 to {MAX_TOKENS - 1}"
            )
        tokens = [None] * (max(ids.values()) + 1)
        for token, rank in ids.items():
            tokens[rank] = token
        vocabulary = cls(tokens, {}, pattern)
        known_ids = {token: rank for token, rank in ids.items() if len(token) == 1}
        for rank, token in enumerate(tokens):
            if token and len(token) > 1:
                splits = (
                    (known_ids.get(token[:i]), known_ids.get(token[i:]))
                    for i in range(1, len(token))
                )
                merge_pair = next(
                    (
                        pair
                        for pair in splits
                        if None not in pair and vocabulary.stay_apart(*pair, known_ids)
                    ),
                    None,
                )
                if merge_pair is None:
                    raise ValueError(
                        f"token {rank} is not the merge of two earlier tokens"
                    )
                vocabulary.halves[rank], known_ids[token] = merge_pair, rank
        return vocabulary

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def stay_apart(self, left: int, right: int, ids: Mapping[str, int]) -> bool:
        """Return whether two adjacent tokens are compatible under the merges in ``ids``.

        Undoes their merges in reverse order, checking for a higher-priority merge across the token boundary.
        """
        rank_limit = MAX_TOKENS
        while ids.get(self.tokens[left] + self.tokens[right], MAX_TOKENS) >= rank_limit:
            left_rank, right_rank = (
                token if token in self.halves else _NO_TOKEN for token in (left, right)
            )
            if left_rank > right_rank:
                rank_limit, left = left, self.halves[left][1]
            elif right_rank != _NO_TOKEN:
                # Equal-rank merges apply left to right, so a merge across the boundary also wins a tie.
                rank_limit, right = right + 1, self.halves[right][0]
            else:
                return True
        return False


class _BoundedCache(dict):
    """A cache that computes values on a miss, stores those whose key passes ``should_cache``, and clears when full."""

    def __init__(
        self,
        compute: Callable,
        should_cache: Callable[[Hashable], bool] = lambda key: True,
    ):
        super().__init__()
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if self._worth_keeping(key):
            self[key] = value
        return value


class _BacktrackingEncoder:
    """Encodes one pre-tokenized piece at a time. A *match* is (token length, id, match of longest proper prefix)."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        self._compatible = _BoundedCache(
            lambda pair: vocabulary.stay_apart(*divmod(pair, MAX_TOKENS), ids)
        )
        self._automaton = ahocorasick.Automaton()
        for token in sorted(ids, key=len):
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            prefix_match = next(
                (self._automaton.get(prefix) for prefix in prefixes if prefix in ids),
                None,
            )
            self._automaton.add_word(token, (len(token), ids[token], prefix_match))
        self._automaton.make_automaton()

    def encode(self, piece: str) -> bytes:
        """Return the token ids of a piece as packed 32-bit integers."""
        byte_chars = piece.encode().decode("latin-1")
        compatible = self._compatible
        longest_matches = [None] * (len(byte_chars) + 1)
        for end_index, match in self._automaton.iter(byte_chars):
            longest_matches[end_index + 1 - match[0]] = match
        dead_ends = bytearray(len(longest_matches))
        stack, position, match = [], 0, longest_matches[0]
        while position < len(byte_chars):
            if match is None:
                dead_ends[position] = True
                length, _, match = stack.pop()
                position -= length
                continue
            length, token, prefix_match = match
            if not dead_ends[position + length] and (
                not stack or compatible[stack[-1][1] * MAX_TOKENS + token]
            ):
                stack.append(match)
                position += length
                match = longest_matches[position]
            else:
                match = prefix_match
        return array("i", [token for _, token, _ in stack]).tobytes()


class Codec:
    """Encodes and decodes batches in one task. Lookup tables are built lazily, so only the vocabulary is serialized."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(
            _BacktrackingEncoder(self._vocabulary).encode,
            lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH,
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            [token and token.encode("latin-1") for token in self._vocabulary.tokens],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokenize = regex.compile(self._vocabulary.pattern).findall
        encode_piece = self._pieces.__getitem__
        packed = [
            b"".join(map(encode_piece, pre_tokenize(text, concurrent=False)))
            for text in texts.to_pylist()
        ]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return to_list_array(np.frombuffer(b"".join(packed), np.int32), lengths)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        token_bytes = to_list_array(
            self._spellings.take(pc.if_else(in_range, ids, None)),
            list_lengths(id_lists),
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_bytes, b""), None)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each text, without truncation or special-token handling.

    Null or empty text yields no tokens. Equal-rank merges apply left to right. Rows are encoded independently, so
    duplicates are preserved and empty input yields empty output. An existing ``output`` column is overwritten.
    """
    return with_arrow_column(
        docs, output, "array<int>", Codec(vocabulary).encode, text_of(text_column)
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each id list. It is binary because a list may end mid-character.

    An empty list yields empty bytes. A null list, or one containing a null or unknown id, yields null. An existing
    ``output`` column is overwritten.
    """
    return with_arrow_column(
        docs, output, "binary", Codec(vocabulary).decode, F.col(ids_column)
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add a struct of ``token_ids`` and their ``decoded`` bytes, using one Python worker where separate calls use two.

    Edge cases are handled as in ``encode``.
    """
    output_type = "struct<token_ids: array<int>, decoded: binary>"
    return with_arrow_column(
        docs, output, output_type, Codec(vocabulary).round_trip, text_of(text_column)
    )
