"""Atomic, versioned table writes that never expose partial results after a rerun or crash.

Every run writes Parquet to a new numbered folder under ``<path>/versions`` and commits it by
writing a completion marker last. Readers use the latest committed version. Nothing is renamed or
overwritten, so this is also safe on object stores and with concurrent readers. A version can
record a fingerprint of its inputs, so that a rerun on the same inputs creates no new version.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterweave.sources import folders

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
VERSION_NAME = re.compile(r"[0-9]{8}-[0-9a-f]{8}")
INPUTS_MARKER = "_INPUTS-"
# Partition paths cannot represent every value, so tables are partitioned on column copies.
FOLDER_SUFFIX = "__folder"
# Write tables concurrently to keep executors busy during each table's small final stages.
CONCURRENT_TABLES = 6

TableBuilders = Mapping[str, Callable[[], DataFrame]]


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    if folders.is_file(spark, path):
        return []
    return list(
        filter(VERSION_NAME.fullmatch, folders.children(spark, f"{path}/versions"))
    )


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version under ``path``, if any."""
    for name in reversed(_list_versions(spark, path)):
        if folders.exists(spark, f"{path}/versions/{name}/{COMPLETE_MARKER}"):
            return f"{path}/versions/{name}"
    return None


def fingerprint(*tables: DataFrame, settings: object = None) -> str:
    """Hash the tables and settings, ignoring row order, in one scan without shuffling the rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
    checksums = [tuple(df.agg(F.count("*"), F.sum(row_hash)).first()) for df in tables]
    return hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()[:32]


def is_up_to_date(spark: SparkSession, path: str, inputs: str | None = None) -> bool:
    """Check that ``path`` has a current version, matching the ``inputs`` fingerprint if given."""
    folder = current_version(spark, path)
    if folder is None or inputs is None:
        return folder is not None
    return folders.exists(spark, f"{folder}/{INPUTS_MARKER}{inputs}")


@contextmanager
def new_version(
    spark: SparkSession, path: str, inputs: str | None = None
) -> Iterator[str]:
    """Yield a new version folder and commit it as the current version if the block succeeds."""
    version_numbers = [int(name.split("-")[0]) for name in _list_versions(spark, path)]
    folder = f"{path}/versions/{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    yield folder
    if inputs is not None:
        folders.touch(spark, f"{folder}/{INPUTS_MARKER}{inputs}")
    folders.touch(spark, f"{folder}/{COMPLETE_MARKER}")
    log.info("completed %s", folder)


def read_parquet(
    spark: SparkSession, schema: StructType | None, *paths: str
) -> DataFrame:
    """Read Parquet and drop the column copies used only for partitioning."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)
    partition_cols = [name for name in df.columns if name.endswith(FOLDER_SUFFIX)]
    return df.drop(*partition_cols) if partition_cols else df


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a folder that does not exist yet, and read it back.

    Filters on a ``partition_by`` column skip other partitions' files using Parquet statistics.
    """
    partition_cols = {f"{name}{FOLDER_SUFFIX}": F.col(name) for name in partition_by}
    df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(folder)
    return read_parquet(df.sparkSession, df.schema, folder)


def write_concurrently(
    spark: SparkSession, builders: TableBuilders, folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<folder>/<name>``."""

    def write_table(name: str) -> DataFrame:
        return write_parquet(builders[name](), f"{folder}/{name}")

    with ThreadPoolExecutor(CONCURRENT_TABLES) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(write_table), name
            )
            for name in builders
        }
    return {name: future.result() for name, future in futures.items()}


def save_table(
    df: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save a DataFrame as the current version of ``path`` and read it back.

    If ``path`` is None, return the DataFrame unchanged.
    """
    if path is None:
        return df
    with new_version(df.sparkSession, path) as folder:
        return write_parquet(df, folder, partition_by)


def save_table_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    inputs: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Reuse the saved table if it is up to date for ``inputs``; otherwise build and save it."""
    if not rebuild and is_up_to_date(spark, path, inputs):
        log.info("reusing %s", path)
        return read_table(spark, path)
    with new_version(spark, path, inputs) as folder:
        return write_parquet(build(), folder)


def save_tables(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Save a set of named tables atomically as one version of ``path``."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, path) as folder:
        return {
            name: write_parquet(df, f"{folder}/{name}") for name, df in tables.items()
        }


def resolve_table(spark: SparkSession, path: str) -> str:
    """Return the current version folder of ``path``, or ``path`` itself if it is unversioned."""
    if not _list_versions(spark, path):
        return path
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no run has finished writing {path}")
    return folder


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    name: str | None = None,
) -> DataFrame:
    """Read plain Parquet, or the current version of a saved table.

    ``name`` selects one of several tables that were saved together.
    """
    folder = resolve_table(spark, path)
    return read_parquet(spark, schema, folder if name is None else f"{folder}/{name}")
