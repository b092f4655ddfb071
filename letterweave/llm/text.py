"""Locale-independent column expressions for text."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(empty_if_null(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL, or null if it has none."""
    host_pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(F.lower(F.regexp_extract(url, host_pattern, 1)), F.lit(""))
