"""Byte-pair encoding (BPE) with a backtracking encoder and an offset table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that their concatenated bytes encode to those two tokens. The encoder therefore does not
apply merges: it picks the longest token compatible with the previous one and backtracks when there
is none. Each prefix has a unique encoding, so dead-end positions are never revisited and encoding
runs in linear time.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable
from hashlib import sha256
from io import BytesIO
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.llm.batches import (
    flatten_lists,
    list_array,
    ranges,
    sliced_udf,
    to_python_strings,
)
from letterweave.llm.vocabulary import MemoCache, Vocabulary, pre_tokenizer, to_symbols

NO_TOKEN = -1
# Prime, so that the slot index depends on both tokens of a pair.
PAIR_SLOTS = 262_139


class MergeTree:
    """The ``tokens`` reachable by BPE, each with the rank and children of its final merge.

    Every task holds a copy, so per-token tables are flat arrays and pairs are packed into integers.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self.n_ids = max(ids.values()) + 1
        self._rank, self._left, self._right = (
            array("i", [-1]) * self.n_ids for _ in range(3)
        )
        self._merge_rank: dict[int, int] = {}
        reachable = {ids[to_symbols(bytes([byte]))] for byte in range(256)}
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in vocabulary.merges
        ]
        last_merge_rank = {token: rank for rank, (_, _, token) in enumerate(merges)}
        for rank, (left, right, token) in enumerate(merges):
            missing = [child for child in (left, right) if child not in reachable]
            if any(last_merge_rank.get(child, -1) > rank for child in missing):
                raise ValueError(
                    f"merge {rank} uses a token that only a later merge makes"
                )
            if not missing and self.compatible(left, right):
                reachable.add(token)
                self._rank[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                self._merge_rank[left * self.n_ids + right] = rank
        self.tokens = array("i", sorted(reachable))

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between the two tokens.

        Undoes their merges in reverse order. A merge of the two tokens at the boundary takes
        priority if its rank is lower than that of the merge just undone; ties go to the leftmost.
        """
        rank_limit = math.inf
        while self._merge_rank.get(left * self.n_ids + right, math.inf) >= rank_limit:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, self._right[left]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._left[right]
            else:
                return True
        return False


class PairCompatibilityCache:
    """Fixed-size, direct-mapped cache of token pair compatibility, populated on demand.

    Each slot stores the most recent pair that hashed to it, with the result in the lowest bit.
    """

    def __init__(self, tree: MergeTree) -> None:
        self._tree = tree
        self._slots = array("q", [-1]) * PAIR_SLOTS

    def compatible(self, left: int, right: int) -> bool:
        pair = left * self._tree.n_ids + right
        entry = self._slots[pair % PAIR_SLOTS]
        if entry >> 1 != pair:
            entry = self._slots[pair % PAIR_SLOTS] = pair << 1 | self._tree.compatible(
                left, right
            )
        return entry & 1 == 1


class BacktrackingEncoder:
    """Encodes the bytes of one pre-token.

    The automaton and pair cache are built lazily, so only flat tables are serialized with tasks.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tree = MergeTree(vocabulary)
        token_bytes = vocabulary.token_bytes()
        self._spellings = b"".join(token_bytes[token] for token in self._tree.tokens)
        self._length = array("i", [0]) * self._tree.n_ids
        self._next_shorter = array("i", [NO_TOKEN]) * self._tree.n_ids
        tokens = {token_bytes[token]: token for token in self._tree.tokens}
        for token in self._tree.tokens:
            raw = token_bytes[token]
            prefixes = (raw[:end] for end in range(len(raw) - 1, 0, -1))
            self._length[token] = len(raw)
            self._next_shorter[token] = next(
                (tokens[p] for p in prefixes if p in tokens), NO_TOKEN
            )
        self._automaton: ahocorasick.Automaton | None = None
        self._pairs: PairCompatibilityCache | None = None

    def _build_automaton(self) -> ahocorasick.Automaton:
        """Index reversed tokens, so one scan of reversed text finds matches by start position."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        buffer = BytesIO(self._spellings)
        for token in self._tree.tokens:
            automaton.add_word(
                buffer.read(self._length[token])[::-1].decode("latin-1"), token
            )
        automaton.make_automaton()
        return automaton

    def _longest_matches(self, raw: bytes) -> list[int]:
        """Return the longest token starting at each byte, which the automaton reports first."""
        longest: list[int] = []
        for end, token in self._automaton.iter(raw[::-1].decode("latin-1")):
            if end == len(longest):
                longest.append(token)
        return longest[::-1]

    def __call__(self, raw: bytes) -> list[int]:
        if self._automaton is None:
            self._automaton, self._pairs = (
                self._build_automaton(),
                PairCompatibilityCache(self._tree),
            )
        longest = self._longest_matches(raw)
        lengths = self._length
        compatible = self._pairs.compatible
        is_dead_end = bytearray(len(raw) + 1)
        tokens: list[int] = []
        position, token = 0, longest[0]
        while True:
            end = position + lengths[token]
            if not is_dead_end[end] and (not tokens or compatible(tokens[-1], token)):
                tokens.append(token)
                if end == len(raw):
                    return tokens
                position, token = end, longest[end]
                continue
            while self._next_shorter[token] == NO_TOKEN:
                is_dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]
            token = self._next_shorter[token]


class OffsetTable:
    """Stores all token bytes in one buffer, with an offset and length per token id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_bytes = vocabulary.token_bytes()
        # Unknown ids map to an empty sentinel entry after the last id.
        tokens = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)
        ]
        self._buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(token) for token in tokens])
        self._offsets = np.cumsum(self._lengths) - self._lengths

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(sequences)
        ids = np.clip(ids, -1, len(self._lengths) - 1)
        lengths = self._lengths[ids]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        raw = self._buffer[ranges(self._offsets[ids], lengths)].tobytes()
        texts = [
            raw[start:end].decode(errors="replace")
            for start, end in pairwise(starts[offsets])
        ]
        return pa.array(texts, pa.string())


def _make_text_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    split = pre_tokenizer(vocabulary.special)
    encoder = BacktrackingEncoder(vocabulary)
    cache = MemoCache(
        lambda pre_token: array("i", encoder(pre_token.encode())).tobytes(),
        fixed={
            text: array("i", [token]).tobytes()
            for text, token in vocabulary.special.items()
        },
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = [
            b"".join(map(cache.__getitem__, split(text)))
            for text in to_python_strings(texts)
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return list_array(
            ids, [len(packed_ids) // ids.itemsize for packed_ids in encoded]
        )

    return encode_batch


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each full text, in one pass without a shuffle.

    Special tokens in the text map to their ids; none are added automatically. Null and empty texts
    produce an empty array. Rows are encoded independently, so duplicates and nulls in other columns
    are preserved. An existing ``output`` column is replaced, and empty input returns no rows.
    """
    return docs.withColumn(
        output, sliced_udf(_make_text_encoder(vocabulary), "array<int>")(text_column)
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each id array, including special tokens.

    Invalid UTF-8 becomes U+FFFD. Null and unknown ids are skipped, and a null array decodes to an
    empty string. An existing ``output`` column is replaced, and empty input returns no rows.
    """
    decode_udf = sliced_udf(OffsetTable(vocabulary).decode, "string")
    return rows.withColumn(output, decode_udf(F.array_compact(ids_column)))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "encoding",
) -> DataFrame:
    """Encode and decode in one Python worker, adding checksums for later verification.

    The ``output`` struct contains ``token_ids``, ``ids_sha256`` (hash of the ids as little-endian
    32-bit integers) and ``decoded_sha256`` (hash of the decoded text).
    """
    encode_batch = _make_text_encoder(vocabulary)
    table = OffsetTable(vocabulary)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        sequences = encode_batch(texts)
        ids, offsets = flatten_lists(sequences)
        id_hashes = [
            sha256(ids[start:end].astype("<u4")).hexdigest()
            for start, end in pairwise(offsets)
        ]
        text_hashes = [
            sha256(text.encode()).hexdigest()
            for text in to_python_strings(table.decode(sequences))
        ]
        field_names = ["token_ids", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays(
            [sequences, id_hashes, text_hashes], field_names
        )

    return_type = (
        "struct<token_ids: array<int>, ids_sha256: string, decoded_sha256: string>"
    )
    return docs.withColumn(
        output, sliced_udf(round_trip_batch, return_type)(text_column)
    )
