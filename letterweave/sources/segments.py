"""Incremental keyed tables whose write cost scales with the incoming data.

Each batch writes one segment and compacts earlier segments into it, following the carry pattern of
a binary counter. After ``n`` batches the table has at most ``log2(n) + 1`` segments, which also
bounds how often a row has been rewritten. Segments are sorted by key hash, so key lookups for a
small batch skip most Parquet pages.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterweave.sources.tables import current_version

KEY_HASH = "key_hash"
MAX_PUSHED_KEYS = 4_096


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batches/{batch_id:010d}"


def count_completed_batches(spark: SparkSession, path: str) -> int:
    """Count completed batches. They commit in order, so binary search avoids listing them all."""

    def is_incomplete(batch_id: int) -> bool:
        return current_version(spark, batch_folder(path, batch_id)) is None

    upper_bound = 1
    while not is_incomplete(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_incomplete)


def cluster_by_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a key hash column, then rebalance and sort partitions by it for data skipping."""
    hashed = df.withColumn(KEY_HASH, F.hash(*keys))
    return hashed.hint("rebalance", KEY_HASH).sortWithinPartitions(KEY_HASH)


def build_key_filter(batch: DataFrame, keys: Sequence[str]) -> Column:
    """Build a pushdown filter on the batch's keys for tables from ``cluster_by_key_hash``.

    The filter keeps every matching row but may include false positives. A batch with more than
    ``MAX_PUSHED_KEYS`` keys would read most pages anyway, so its filter keeps all rows.
    """
    hashes = batch.select(F.hash(*keys)).distinct().take(MAX_PUSHED_KEYS + 1)
    if not 0 < len(hashes) <= MAX_PUSHED_KEYS:
        return F.lit(bool(hashes))
    return F.expr(f"{KEY_HASH} IN ({', '.join(str(row[0]) for row in hashes)})")


@dataclass(frozen=True)
class IncrementalTable:
    """Table ``name`` stored as segments under ``path``; ``merge`` reduces rows on compaction."""

    spark: SparkSession
    path: str
    name: str
    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct

    def read(
        self, num_batches: int | None = None, near: Column | None = None
    ) -> DataFrame:
        """Read the first ``num_batches`` batches, or all completed batches by default.

        ``near`` is an optional filter from ``build_key_filter``.
        """
        count = (
            count_completed_batches(self.spark, self.path)
            if num_batches is None
            else num_batches
        )
        df = self._between(0, count)
        return (df if near is None else df.filter(near)).drop(KEY_HASH)

    def segment(self, batch_id: int, df: DataFrame) -> dict[str, DataFrame]:
        """Build the segment that batch ``batch_id`` must save to add ``df`` to the table."""
        to_compact = self._between(batch_id & (batch_id + 1), batch_id).drop(KEY_HASH)
        return {
            self.name: cluster_by_key_hash(
                self.merge(to_compact.unionByName(df)), self.keys
            )
        }

    def _between(self, start: int, stop: int) -> DataFrame:
        versions = []
        while stop > start:
            versions.append(
                current_version(self.spark, batch_folder(self.path, stop - 1))
            )
            stop &= stop - 1
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(KEY_HASH, "integer")
        )
        return reader.parquet(*(f"{version}/{self.name}" for version in versions))
