"""Kneser-Ney byte n-gram models for non-toxic and toxic text, with shared back-off counts.

An n-gram gets per-class discounted counts only if it is significantly more frequent in toxic
documents. All other counts, and the discounted mass, go into one interpolated Kneser-Ney model to
which both classes back off. A rare expression is therefore equally likely in both classes, instead
of favouring whichever one it happened to occur in. Words are modelled byte by byte, so a known
toxic word generalises to its unseen inflections, in any script.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from letterweave.llm.batches import ranges, split_words, to_python_strings

# An n-gram is packed into one 64-bit integer, zero-padded before the start of its word.
ORDER = 8
# Maps each tier's highest order to its lowest. A tier's statistics depend only on n-grams that
# share the same lowest-order context, so the tier can be computed in independent shards.
TIERS = {2: 1, 4: 3, ORDER: 5}
DISCOUNT = 0.75
# G-test threshold for a difference between classes; 1 n-gram in 15,000 reaches it by chance.
SIGNIFICANCE = 16.0
MIN_LIFT = 5.0
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(ORDER + 1)], np.uint64).view(
    np.int64
)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort((first << 32) | second)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def split_normalised_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts, replace ASCII punctuation with spaces and apply ``split_words``."""
    normalised = [
        text.lower().encode().translate(_PUNCTUATION_TO_SPACE)
        for text in to_python_strings(texts)
    ]
    return split_words(pa.array(normalised, pa.string()))


class WordNgrams:
    """Byte n-grams of words: one per byte, plus one for the end-of-word marker."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64) + 1
        offsets = ranges(np.zeros_like(self._lengths), self._lengths)
        joined = bytes(ORDER - 1) + b" ".join(words) + b" "
        windows = np.ndarray(len(offsets), ">i8", joined, strides=1).astype(np.int64)
        within_word = windows & LOW_BYTES[np.minimum(offsets + 1, ORDER)]
        self.ngrams, self._ngram = np.unique(within_word, return_inverse=True)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the n-gram ``values`` for each word."""
        word_ids = np.repeat(np.arange(len(self._lengths)), self._lengths)
        return np.bincount(word_ids, values[self._ngram])


class TextNgrams(WordNgrams):
    """Byte n-grams of the distinct words that ``split_normalised_words`` extracts from texts."""

    def __init__(self, texts: pa.Array) -> None:
        words, self._word, self._text = split_normalised_words(texts)
        super().__init__(words)

    def occurrences(self) -> np.ndarray:
        """Return the total occurrence count of each n-gram."""
        word_counts = np.bincount(self._word, minlength=len(self._lengths))
        return np.bincount(self._ngram, np.repeat(word_counts, self._lengths)).astype(
            np.int64
        )

    def documents(self) -> np.ndarray:
        """Return the document frequency of each n-gram."""
        text, word = _distinct_pairs(self._text, self._word)
        starts = (np.cumsum(self._lengths) - self._lengths)[word]
        lengths = self._lengths[word]
        _, ngram = _distinct_pairs(
            np.repeat(text, lengths), self._ngram[ranges(starts, lengths)]
        )
        return np.bincount(ngram, minlength=len(self.ngrams))


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(queries), default)
    index = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[index] == queries, values[index], default)


def _interpolation_step(
    ngrams: np.ndarray, counts: np.ndarray, discounted: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return each query n-gram's discounted probability and its context's back-off weight."""
    contexts, index = np.unique(ngrams >> 8, return_inverse=True)
    probs = discounted / np.maximum(np.bincount(index, counts), 1)[index]
    backoff = 1.0 - np.bincount(index, probs)
    return np.array(
        [
            _lookup_sorted(ngrams, probs, queries, 0.0),
            _lookup_sorted(contexts, backoff, queries >> 8, 1.0),
        ]
    )


def _is_toxicity_marker(doc_freqs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Flag n-grams with a significant lift of at least ``MIN_LIFT`` in toxic documents."""
    expected = np.outer(doc_freqs.sum(axis=1), totals / max(totals.sum(), 1))
    ratio = np.divide(
        doc_freqs, expected, out=np.zeros(doc_freqs.shape), where=doc_freqs > 0
    )
    g_statistic = 2 * (doc_freqs * np.log(np.where(doc_freqs > 0, ratio, 1))).sum(
        axis=1
    )
    return (g_statistic >= SIGNIFICANCE) & (ratio[:, 1] >= MIN_LIFT * ratio[:, 0])


def shared_interpolation_step(
    ngrams: np.ndarray, counts: np.ndarray, tier: int, queries: np.ndarray
) -> np.ndarray:
    """Combine all orders of a tier into one interpolation step, given a shard's sorted n-grams."""
    probs = np.zeros(len(queries))
    backoff = np.ones(len(queries))
    for order in range(tier, TIERS[tier] - 1, -1):
        discounted = np.maximum(counts - DISCOUNT, 0)
        order_probs, order_backoff = _interpolation_step(
            ngrams, counts, discounted, queries & LOW_BYTES[order]
        )
        probs = probs + backoff * order_probs
        backoff = backoff * order_backoff
        # Lower orders use continuation counts: the number of distinct preceding bytes.
        ngrams, counts = np.unique(
            ngrams[counts > 0] & LOW_BYTES[order - 1], return_counts=True
        )
    return np.array([probs, backoff])


def top_tier_steps(
    ngrams: np.ndarray,
    occurrences: np.ndarray,
    doc_freqs: np.ndarray,
    totals: np.ndarray,
    queries: np.ndarray,
) -> np.ndarray:
    """Return the highest tier's shared interpolation step, followed by the per-class steps.

    The counts have one column per class, and ``totals`` sums ``doc_freqs`` over all shards.
    """
    discounted = (
        np.maximum(occurrences - DISCOUNT, 0)
        * _is_toxicity_marker(doc_freqs, totals)[:, None]
    )
    class_steps = (
        _interpolation_step(ngrams, *columns, queries)
        for columns in zip(occurrences.T, discounted.T)
    )
    shared_step = shared_interpolation_step(
        ngrams, (occurrences - discounted).sum(axis=1), ORDER, queries
    )
    return np.vstack([shared_step, *class_steps])


def interpolate(steps: dict[int, np.ndarray]) -> np.ndarray:
    """Combine the interpolation steps of all tiers into per-class probabilities."""
    shared_probs = 1 / 256
    for tier in sorted(TIERS):
        shared_probs = steps[tier][0] + steps[tier][1] * shared_probs
    return steps[ORDER][2::2] + steps[ORDER][3::2] * shared_probs
