"""Byte-level BPE tokenizer using greedy longest-match with backtracking.

A token sequence equals the output of standard rank-ordered BPE if and only if every adjacent pair
is *compatible*: running BPE on the pair's concatenated bytes yields the same two tokens. The encoder
takes the longest token at each position, tries shorter ones while they are incompatible with the
previous token, and backtracks if none fits. Dead-end positions are never revisited, so the running
time is linear in the length of a pre-tokenized piece, whereas naive merging is quadratic.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Hashable
from itertools import pairwise
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.kernels import map_column, sanitize_text
from plumbline.llm.text import evaluate_once
from plumbline.runtime import TooLargeError
from plumbline.sources.storage import get_file_count_and_size, read_text

#: Pre-tokenization regex for byte-level vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken does not classify them as letters or digits.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)

# The lookbehind avoids checking common characters against every range.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_UNICODE_CLASS}])")

#: Maximum size of a rank file to broadcast to executors; enough for millions of tokens.
MAX_VOCABULARY_BYTES = 64 << 20

_MEMO_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 48
_NO_TOKEN = -1


class Tokenizer:
    """Encodes and decodes Spark columns with a BPE vocabulary, without special tokens."""

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._pattern = pattern
        self._shared = spark.sparkContext.broadcast({"ranks": ranks})

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a tokenizer from a rank file with one base64 token and its rank per line."""
        if get_file_count_and_size(spark, path)[1] > MAX_VOCABULARY_BYTES:
            raise TooLargeError(f"{path} is too large to be a vocabulary.")
        lines = [
            line.split() for line in read_text(spark, path).splitlines() if line.strip()
        ]
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids. Null or empty text yields an empty array."""
        return map_column(self._encode_batch, sanitize_text(text), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. The result is null for a null array or any unknown id."""
        return map_column(self._decode_batch, ids.cast("array<int>"), "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` bytes, computed in one Python UDF."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_batch(texts)
            decoded = self._decode_batch(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        result_type = "struct<token_ids: array<int>, decoded: binary>"
        return map_column(encode_and_decode, sanitize_text(text), result_type)

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        encoder = self._built_once(BacktrackingEncoder, self._pattern)
        encoded = [encoder.encode(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([offsets[:0], *encoded])
        )

    def _decode_batch(self, id_lists: pa.Array) -> pa.Array:
        return self._built_once(_Decoder).decode(id_lists)

    def _built_once(self, kind: type, *args: Any) -> Any:
        """Return a ``kind`` instance, cached in the worker's broadcast value for later tasks."""
        worker_cache = self._shared.value
        if kind.__name__ not in worker_cache:
            worker_cache[kind.__name__] = kind(worker_cache["ranks"], *args)
        return worker_cache[kind.__name__]


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row, including duplicates."""
    encoded_df = docs.select(
        "doc_id", evaluate_once(tokenizer.encode("text")).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


class BacktrackingEncoder:
    """Encodes one text at a time. Bytes are stored as Latin-1 strings for Aho-Corasick search."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {
            _NO_TOKEN: ""
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._compatible = _BoundedCache(self._survives_merging)
        self._pieces = _BoundedCache(self._encode_piece)

    def encode(self, text: str) -> np.ndarray:
        """Pre-tokenize ``text`` and return the concatenated token ids of its pieces."""
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self.split(text))), np.int32
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the split pattern, using Unicode 16 character classes."""
        masked, n_masked = _NEWER_UNICODE_PATTERN.subn(
            "\N{REPLACEMENT CHARACTER}", text
        )
        if not n_masked:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        ids = [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        return array("i", ids).tobytes()

    def _backtrack(self, data: str) -> list[int]:
        tokens = self._tokens
        longest_prefix = self._shorter
        compatible = self._compatible

        # Matches are ordered by end offset, so the last one for each start offset is the longest.
        longest_match = [_NO_TOKEN] * (len(data) + 1)
        for last_index, (token, distance_to_start) in self._automaton.iter(data):
            longest_match[last_index - distance_to_start] = token

        dead_end = bytearray(len(data) + 1)
        stack = [_NO_TOKEN]
        position = 0
        token = longest_match[0]
        while position < len(data):
            end = position + len(tokens[token])
            if token == _NO_TOKEN:
                dead_end[position] = True
                token = stack.pop()
                position -= len(tokens[token])
            elif dead_end[end] or not compatible[stack[-1], token]:
                token = longest_prefix[tokens[token]]
            else:
                stack.append(token)
                position, token = end, longest_match[end]
        return stack[1:]

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )

    def _survives_merging(self, pair: tuple[int, int]) -> bool:
        """Return whether merging a token pair's bytes, lowest rank first, reproduces the pair."""
        expected = [self._tokens[token] for token in pair if token != _NO_TOKEN]
        parts = list("".join(expected))
        ranks = self._ranks
        while merges := [
            (ranks[merged], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if (merged := left + right) in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected


class _Decoder:
    """Vectorized decoder that converts a batch of token id lists to bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(id_lists.values, self._ids))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


class _BoundedCache(dict):
    """Memoizes a function for short keys and evicts all entries when full."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
