"""Schema-agnostic union, deduplication and rollup helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_all_to_string(table: DataFrame) -> DataFrame:
    return table.select(*(table[name].cast("string") for name in table.columns))


def union_extracts(extracts: Iterable[DataFrame]) -> DataFrame:
    """Union extracts by name, casting all columns to string and filling missing ones with null."""
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(cast_all_to_string, extracts))


def distinct_rows(table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows. With ``keys``, keep the minimum row per key for deterministic results."""
    if not keys:
        return table.distinct()
    return (
        table.groupBy(*keys)
        .agg(F.min(F.struct(*table.columns)).alias("_row"))
        .select("_row.*")
    )


def roll_up(
    table: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    merged: Sequence[Column],
) -> DataFrame:
    """Compute ``n_rows`` and measures by ``keys``, with rollup subtotals and a grand total.

    Rows are aggregated once with ``measures``, and the ``merged`` expressions roll up those results.
    ``depth`` is a row's number of grouping keys. Empty input still produces a grand total row.
    """
    measures = [F.count("*").alias("n_rows"), *measures]
    depth = len(keys) - sum(F.grouping(key) for key in keys)
    return (
        table.groupBy(*keys)
        .agg(*measures)
        .unionByName(table.limit(0).agg(*measures), allowMissingColumns=True)
        .rollup(*keys)
        .agg(depth.alias("depth"), F.sum("n_rows").alias("n_rows"), *merged)
        .filter((F.col("n_rows") > 0) | (F.col("depth") == 0))
    )
