"""Readers for the input tables, each with an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterweave.sources import folders, schemas
from letterweave.sources.tables import read_parquet, read_table, resolve_table

Roles = Mapping[str, str]


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Sequence[str],
    roles: Roles | None = None,
) -> DataFrame:
    """Read a snapshot with canonical column names, failing if a required column is missing.

    ``roles`` maps canonical names to stored column names, e.g. ``{"source": "sender"}``.
    Optional columns are cast to their declared type, or filled with nulls if missing.
    Extra columns are preserved.
    """
    roles = dict(roles or {})
    folder = resolve_table(spark, path)
    stored_types = {
        field.name: field.dataType for field in read_parquet(spark, None, folder).schema
    }
    schemas.check_columns(stored_types, schema, required_columns, roles)

    names = [roles.get(field.name, field.name) for field in schema]
    read_types = {
        name: stored_types.get(name, field.dataType)
        for name, field in zip(names, schema)
    }
    extra_columns = {
        name: stored_types[name]
        for name in stored_types
        if name not in (*names, *schema.names)
    }
    snapshot = read_parquet(
        spark, schemas.schema_of(**read_types, **extra_columns), folder
    )
    renamed = snapshot.toDF(*schema.names, *extra_columns)
    return renamed.to(StructType([*schema, *schemas.schema_of(**extra_columns)]))


def read_edges(spark: SparkSession, path: str, roles: Roles | None = None) -> DataFrame:
    """Read an edge snapshot. The letter ID, sender, recipient and archive columns are required."""
    return read_snapshot(
        spark, path, schemas.EDGES, schemas.REQUIRED_EDGE_COLUMNS, roles
    )


def read_nodes(spark: SparkSession, path: str, roles: Roles | None = None) -> DataFrame:
    """Read a node snapshot. The actor ID and source archives columns are required."""
    return read_snapshot(
        spark, path, schemas.NODES, schemas.REQUIRED_NODE_COLUMNS, roles
    )


def read_labels(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the lookup table with one short label per archive name; empty if ``path`` is None."""
    if path is None:
        return spark.range(0).to(schemas.LABELS)
    return read_table(spark, path, schemas.LABELS)


def read_graph(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union one or more triple tables without deduplicating.

    Every job filters by predicate, so large tables should be partitioned by ``p``.
    """
    tables = [resolve_table(spark, path) for path in paths]
    read = partial(read_parquet, spark, schemas.TRIPLES)
    if not any(folders.is_partitioned(spark, table) for table in tables):
        return read(*tables)
    return reduce(DataFrame.unionByName, map(read, tables))


def read_response_files(spark: SparkSession, path: str, request: str) -> DataFrame:
    """Read query responses stored as one JSON file each, using the file path as ``doc_id``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("doc_id"),
        F.lit(request).alias("request"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def read_responses(
    spark: SparkSession,
    table_paths: Sequence[str],
    file_sources: Sequence[tuple[str, str]],
) -> DataFrame:
    """Union response tables and JSON files into ``doc_id`` (as a string), ``request`` and ``body``.

    ``file_sources`` holds ``(request, folder)`` pairs.
    """
    dfs = [read_table(spark, path, schemas.RESPONSES) for path in table_paths]
    dfs += [read_response_files(spark, path, request) for request, path in file_sources]
    columns = F.col("doc_id").cast("string"), "request", "body"
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds a collection's tables as ``<table>.parquet`` files or folders."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def triples(self) -> DataFrame:
        return read_graph(self.spark, self.path("triples"))

    def graph(self) -> DataFrame:
        return read_graph(self.spark, self.path("triples"), self.path("vocab_triples"))

    def responses(self) -> DataFrame:
        return read_table(self.spark, self.path("result_docs"), schemas.RESPONSES)

    def edges(self) -> DataFrame:
        return read_edges(self.spark, self.path("letter_edges"))

    def nodes(self) -> DataFrame:
        return read_nodes(self.spark, self.path("actor_nodes"))

    def feed(self) -> DataFrame:
        return read_table(self.spark, self.path("letter_feed"), schemas.FEED)

    def actor_lists(self) -> DataFrame:
        return read_table(self.spark, self.path("actor_lists"), schemas.ACTOR_LISTS)

    def verdicts(self) -> DataFrame:
        return read_table(self.spark, self.path("duplicate_reviews"), schemas.VERDICTS)

    def labels(self) -> DataFrame:
        return read_labels(self.spark, self.path("source_labels"))
