"""Normalise personal names for word order, case, accents and historical spelling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that are interchangeable in historical spelling.
SPELLING_VARIANTS = {"c": "k", "w": "v"}
# The Unicode blocks of accented Latin letters.
ACCENTED_LATIN = (range(0xC0, 0x250), range(0x1E00, 0x1F00))


def _build_transliteration_map() -> dict[str, str]:
    letters = [
        chr(code) for block in ACCENTED_LATIN for code in block if chr(code).islower()
    ]
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accent_map = {
        letter: base for letter, base in base_letters.items() if base != letter
    }
    return {
        k: SPELLING_VARIANTS.get(v, v) for k, v in accent_map.items()
    } | SPELLING_VARIANTS


def tokenize_name(name: Column) -> Column:
    """Split a name into normalised lowercase tokens, surname last, dropping parenthesised text."""
    char_map = _build_transliteration_map()
    cleaned = F.regexp_replace(F.lower(name), r"\([^)]*\)|\p{M}", "")
    surname_last = F.regexp_replace(cleaned, r"(?s)^([^,]*),(.*)$", "$2 $1")
    transliterated = F.translate(
        surname_last, "".join(char_map), "".join(char_map.values())
    )
    return F.array_remove(F.split(transliterated, r"[^\p{L}\p{N}]+"), "")


def full_name(tokens: Column) -> Column:
    """Join all name tokens in alphabetical order."""
    return F.array_join(F.sort_array(tokens), " ")


def short_name(tokens: Column) -> Column:
    """Return the first initial and surname, or null for a single-token name."""
    initial = F.get(tokens, 0).substr(1, 1)
    surname = F.try_element_at(tokens, F.lit(-1))
    return F.when(F.array_size(tokens) > 1, F.concat_ws(" ", initial, surname))


def spelling_keys(tokens: Column) -> Column:
    """Return blocking keys: the name itself and each variant with one surname character deleted.

    Names whose surnames differ by one insertion, deletion or substitution share a key.
    """
    surname = F.try_element_at(tokens, F.lit(-1))
    given_names = full_name(F.slice(tokens, 1, F.array_size(tokens) - 1))

    def build_key(position: Column) -> Column:
        return F.concat_ws(" ", given_names, F.overlay(surname, F.lit(""), position, 1))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(surname) + 1), build_key)
    )


def is_abbreviated(tokens: Column) -> Column:
    """Check whether the first name is only an initial."""
    return (F.array_size(tokens) > 1) & (F.length(F.get(tokens, 0)) == 1)
