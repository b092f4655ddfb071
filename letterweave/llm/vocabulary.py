"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from pathlib import Path

import regex
from tokenizers.pre_tokenizers import ByteLevel

MEMO_ENTRIES = 80_000
MEMO_KEY_LENGTH = 48
LAST_BASIC_CHARACTER = chr(0xFFFF)
BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")

# Vocabulary files map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTING_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_SYMBOL = {byte: 256 + index for index, byte in enumerate(_NON_PRINTING_BYTES)}
SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}


def _character_class(characters: Iterable[str]) -> str:
    runs = groupby(enumerate(map(ord, characters)), lambda entry: entry[1] - entry[0])
    ranges = ([code_point for _, code_point in run] for _, run in runs)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in ranges)


@cache
def _split_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Build the byte-level split regexes: a fast BMP-only pattern and a full Unicode pattern.

    Libraries support different Unicode versions, so every letter and digit that is unassigned in
    Python's Unicode database is checked against ``tokenizers``.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    splitter = ByteLevel(add_prefix_space=False)

    def find_chars(pattern: str, example: str) -> list[str]:
        return [
            character
            for character in regex.findall(pattern, all_chars)
            if unicodedata.category(character) != "Cn"
            or len(splitter.pre_tokenize_str(example + character)) == 1
        ]

    char_classes = (
        find_chars(r"\p{L}", "a"),
        find_chars(r"\p{N}", "1"),
        find_chars(r"\s", "\t"),
    )

    def compile_pattern(max_char: str) -> re.Pattern:
        letter, digit, space = (
            _character_class(c for c in chars if c <= max_char)
            for chars in char_classes
        )
        return re.compile(
            f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )

    return compile_pattern(LAST_BASIC_CHARACTER), compile_pattern(all_chars[-1])


def pre_tokenizer(special_tokens: Iterable[str]) -> Callable[[str], list[str]]:
    """Return a function that splits text into special tokens and BPE pre-tokens."""
    bmp_regex, full_regex = _split_patterns()
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_regex = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def split(text: str) -> list[str]:
        pattern = (
            bmp_regex
            if text.isascii() or not BEYOND_BASIC_PLANE.search(text)
            else full_regex
        )
        first, *rest = special_regex.split(text)
        pre_tokens = pattern.findall(first)
        for token, segment in zip(rest[::2], rest[1::2]):
            pre_tokens += [token, *pattern.findall(segment)]
        return pre_tokens

    return split


@dataclass(frozen=True)
class Vocabulary:
    """Token ``ids`` and ranked ``merges`` in the byte-level alphabet, plus ``special`` token ids."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a local tokenizer file. Executors receive the vocabulary and don't need the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        splitter = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_supported = (
            model["type"] == "BPE"
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not (splitter["add_prefix_space"] or config.get("normalizer"))
            and not any(map(model.get, unsupported))
            and not any(
                t["single_word"] or t["lstrip"] or t["rstrip"] for t in added_tokens
            )
            and all(to_symbols(bytes([byte])) in model["vocab"] for byte in range(256))
        )
        if not is_supported:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        return cls(model["vocab"], list(map(tuple, merges)), special_tokens)

    def token_bytes(self) -> dict[int, bytes]:
        """Return a mapping from token id to raw bytes."""
        regular_tokens = {
            token_id: symbols.translate(SYMBOL_TO_BYTE).encode("latin-1")
            for symbols, token_id in self.ids.items()
            if symbols not in self.special
        }
        return regular_tokens | {
            token_id: text.encode() for text, token_id in self.special.items()
        }


def to_symbols(raw: bytes) -> str:
    return raw.decode("latin-1").translate(BYTE_TO_SYMBOL)


class MemoCache(dict):
    """A bounded cache of ``compute`` results, with ``fixed`` entries that are never evicted."""

    def __init__(self, compute: Callable, fixed: Mapping | None = None) -> None:
        self._compute, self._fixed = compute, fixed or {}
        super().__init__(self._fixed)

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= MEMO_ENTRIES + len(self._fixed):
            self.clear()
            self.update(self._fixed)
        if len(key) <= MEMO_KEY_LENGTH:
            self[key] = value
        return value
