"""Aggregations and joins on long, skewed IRI keys, where one key may hold a third of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.sources.scratch import Saved

BLOCK_ROWS = 500
SALT_ROWS = 200_000
MAX_HOT_KEYS = 100_000
TASK_ROWS = 500_000
MIN_TASK_ROWS = 30_000


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that keeps the cores busy with at most about ``TASK_ROWS`` rows per task.

    Spark sizes tasks by compressed bytes, but IRIs are many times larger in a sort or a hash map.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + n_rows // MIN_TASK_ROWS
    )
    return max(parallelism, math.ceil(n_rows / TASK_ROWS))


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` for aggregates that collect values or compare strings.

    Spark uses sort-based aggregation for these, which is fast only if keys differ in their first
    bytes. IRIs share a common prefix, so a hash of the keys is used as the first grouping column.
    """
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join
    come directly from a shuffle, which a table just aggregated on the same keys would skip.
    Null-safe join keys always get their own shuffle, so skew join optimisation can still apply.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _broadcast_hot_keys(counts: DataFrame, n_buckets: Column) -> DataFrame:
    """Broadcast the top ``MAX_HOT_KEYS`` keys by bucket count; others are too rare to skew."""
    return F.broadcast(
        counts.filter(n_buckets > 1)
        .orderBy(n_buckets.desc(), "_key")
        .limit(MAX_HOT_KEYS)
    )


def _join_hot_keys(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    return rows.join(hot, F.xxhash64(*keys) == F.col("_key"), "left").drop("_key")


def _assign_salt(count: str, spread: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*spread), F.coalesce(count, F.lit(1)))


def _explode_salts(count: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.coalesce(count, F.lit(1)) - 1)
    )


def salted_lookup(
    rows: DataFrame,
    table: Saved,
    keys: Sequence[str],
    frequency_col: str | None = None,
    spread: Sequence[str] | None = None,
    how: str = "inner",
    merge: bool = False,
) -> DataFrame:
    """Run ``lookup`` against a saved table, handling key skew without relying on AQE.

    A small table is broadcast. Otherwise, rows with a hot key are salted by a hash of their
    ``spread`` columns, so each task gets about ``SALT_ROWS`` of them. Row counts per key come from
    the table's ``frequency_col`` if given, or are computed from ``rows``. ``merge`` forces a
    sort-merge join, so Spark does not broadcast a side of the salted join just because its
    compressed files look small.
    """
    if table.is_small:
        return lookup(rows, table.for_join(), keys, how)
    frequency_df, weight = (
        (rows, F.lit(1))
        if frequency_col is None
        else (table.rows, F.col(frequency_col))
    )
    n_salts = F.ceil(F.sum(weight) / SALT_ROWS).alias("_salt")
    hot_keys = _broadcast_hot_keys(
        frequency_df.groupBy(F.xxhash64(*keys).alias("_key")).agg(n_salts),
        F.col("_salt"),
    )
    salt = _assign_salt("_salt", spread or rows.columns)
    salted = _join_hot_keys(rows, keys, hot_keys).withColumn("_salt", salt)
    replicated = _join_hot_keys(table.rows, keys, hot_keys).withColumn(
        "_salt", _explode_salts("_salt")
    )
    if merge:
        replicated = replicated.hint("merge")
    return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner-join on keys that may be skewed on either or both sides.

    A key with little input can produce huge output, which AQE cannot detect. Its rows are
    therefore salted into blocks, and each pair of left and right blocks is joined independently.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys).alias("_key")
    salt_cols = ("_left", "_right")
    all_keys = left.select(key_hash, F.lit("_left").alias("side")).union(
        right.select(key_hash, F.lit("_right"))
    )
    block_counts = (
        F.least(
            F.ceil(F.count_if(F.col("side") == side) / block_rows), F.lit(n_partitions)
        ).alias(side)
        for side in salt_cols
    )
    hot_keys = _broadcast_hot_keys(
        all_keys.groupBy("_key").agg(*block_counts), F.col("_left") * F.col("_right")
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted = _join_hot_keys(rows, keys, hot_keys).withColumn(
            salt_col, _assign_salt(salt_col, rows.columns)
        )
        return salted.withColumn(other_salt_col, _explode_salts(other_salt_col))

    salted_left = salt_and_replicate(left, "_left", "_right").repartition(
        n_partitions, *keys, *salt_cols
    )
    return salted_left.join(
        salt_and_replicate(right, "_right", "_left"), [*keys, *salt_cols]
    ).drop(*salt_cols)
