"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from letterweave.llm.batches import list_array, sliced_udf, split_words

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    vocab, word_ids, row_ids = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[word_ids]
    n_words = np.bincount(row_ids, minlength=len(texts))
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    padded = np.zeros(len(hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(hashes)) + row_ids * width] = hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    starts = np.cumsum(n_words + width) - n_words - width
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    signed = window_hashes.view(np.int64)
    runs = [
        np.sort(signed[start : start + count]) for start, count in zip(starts, counts)
    ]
    shingles = np.concatenate([signed[:0], *runs])
    row_ids = np.repeat(np.arange(len(texts)), counts)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (row_ids[1:] != row_ids[:-1])
    return list_array(
        shingles[is_first], np.bincount(row_ids[is_first], minlength=len(texts))
    )


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct ``width``-word shingles of a text as sorted 64-bit hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle; null or blank text produces none.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    return sliced_udf(partial(_shingle_sets, width=width), "array<bigint>")(text)
