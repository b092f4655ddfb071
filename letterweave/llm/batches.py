"""Helpers for processing Arrow batches in a task, with working memory independent of batch size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits narrow rows; with text columns, every worker retains much larger buffers.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so reused workers do not stay at peak usage while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` string bytes or list elements, without splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // size
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:stop]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to its input column one slice at a time.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for each filter
    and column that uses its result.
    """

    def apply_in_slices(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(chunk) for chunk in slices(values)])
        release_memory()
        return results

    use_small_batches(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def apply_to_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each group. The caller must bound group sizes.

    The right columns are re-aliased because Spark otherwise rejects inputs from the same table.
    """
    cogrouped = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return cogrouped.applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return [raw.decode(errors="replace") for raw in encoded]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace.

    Returns the distinct words as bytes, and the word index and text index of each occurrence.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pc.list_flatten(word_lists).dictionary_encode()
    word_ids = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return (
        unique_words,
        word_ids[is_word],
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets, including the final end offset."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, np.concatenate([[0], np.cumsum(lengths)])
