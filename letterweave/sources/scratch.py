"""Intermediate tables that truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from letterweave.sources import folders
from letterweave.sources.tables import write_parquet

log = logging.getLogger(__name__)

BROADCAST_ROWS = 500_000
BROADCAST_FILE_BYTES = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch_dirs: ContextVar[list[ScratchDir]] = ContextVar("opened_in_block")


@dataclass(frozen=True)
class Saved:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    path: str

    @property
    def count(self) -> int:
        return self.metrics["count"]

    @cached_property
    def is_small(self) -> bool:
        """Whether auto-broadcast is enabled and the table is within the row and byte limits."""
        spark = self.rows.sparkSession
        return (
            not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
            and self.count <= BROADCAST_ROWS
            and folders.size(spark, self.path) <= BROADCAST_FILE_BYTES
        )

    def reshaped(self, rows: DataFrame) -> Saved:
        """Wrap a DataFrame derived from this table, reusing the table's metrics and path.

        ``rows`` must not exceed this table in row count or row width.
        """
        return Saved(rows, self.metrics, self.path)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


class ScratchDir:
    """A unique folder under the checkpoint folder for one computation's intermediate tables.

    Writing a table also gives Spark accurate size statistics, so it is broadcast only if small.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = folders.new_work_folder(spark, purpose)
        self._numbers = itertools.count()
        self._written: set[str] = set()
        _active_scratch_dirs.get([]).append(self)

    def save(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
    ) -> Saved:
        """Write and count ``rows``, and evaluate the aggregate ``metrics`` in the same pass.

        Upstream shuffle files are not needed after the write, so Spark may delete them immediately.
        """
        path = f"{self._folder}/table-{next(self._numbers)}"
        observation = Observation()
        metrics = {"count": F.count("*"), **metrics}
        rows = rows.observe(
            observation, *(m.alias(name) for name, m in metrics.items())
        )
        with setting(self._spark, SHUFFLE_CLEANUP, "true"):
            written_df = write_parquet(rows, path, partition_by)
        self._written.add(path)
        log.info("wrote %s %s", path, observation.get)
        return Saved(written_df, observation.get, path)

    def union(self, tables: Sequence[Saved]) -> DataFrame:
        """Union tables that share a schema by reading them in a single scan."""
        reader = self._spark.read.schema(tables[0].rows.schema)
        return reader.parquet(*(table.path for table in tables))

    def discard(self, *tables: Saved) -> None:
        """Delete the given tables written by ``save``. They must no longer be in use."""
        self._remove({table.path for table in tables})

    def keep_only(self, *tables: Saved) -> None:
        """Delete all tables written by ``save`` except ``tables``."""
        self._remove(self._written - {table.path for table in tables})

    def finish(self, result: DataFrame) -> DataFrame:
        """Write the final result and delete the intermediate tables."""
        saved = self.save(result)
        self.keep_only(saved)
        return saved.rows

    def _remove(self, paths: set[str]) -> None:
        for path in paths & self._written:
            file_system, hadoop_path = folders.resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._written.remove(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables of every ``ScratchDir`` created inside the block.

    An operator's result may read these tables lazily, so it must be written or shown in the block.
    """
    scratch_dirs: list[ScratchDir] = []
    token = _active_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _active_scratch_dirs.reset(token)
        for scratch in scratch_dirs:
            scratch.keep_only()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, for plans that read the DataFrame multiple times."""
    context = rows.sparkSession.sparkContext
    folder = folders.get_checkpoint_folder(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Write a DataFrame that is likely small, so that Spark has size statistics for join planning.

    It is then broadcast if small and shuffled otherwise. If its size were only known at runtime,
    Spark would first shuffle the large side on a low-cardinality join key, limiting parallelism.
    """
    return ScratchDir(df.sparkSession, "lookup").save(df).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
