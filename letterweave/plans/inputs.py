"""Loaders that read snapshots from a data folder and apply only the cleaning steps a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.operators import cleaning
from letterweave.sources.readers import DataFolder


def layered_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edges with archive aliases merged and sentinel values replaced with null."""
    return cleaning.null_sentinels(
        cleaning.merge_aliases(DataFolder(spark, data_dir).edges())
    )


def labelled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layered edges with short labels, falling back to the archive name if unlabelled."""
    labels = DataFolder(spark, data_dir).labels()
    return cleaning.add_short_labels(
        layered_edges(spark, data_dir), labels, or_own_name=True
    )


def dated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layered edges with dates normalized and classified by precision."""
    return cleaning.normalize_dates(layered_edges(spark, data_dir))


def nodes_with_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nodes with multivalued columns split into arrays."""
    return cleaning.split_lists(DataFolder(spark, data_dir).nodes())


def cleaned_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nodes with all cleaning steps applied."""
    return cleaning.clean_nodes(DataFolder(spark, data_dir).nodes())


def load_actor_list(
    spark: SparkSession, data_dir: str, list_name: str
) -> DataFrame | None:
    """Return the ``node`` IDs in the named actor list, or None (no filter) if the name is empty."""
    if not list_name:
        return None
    lists = DataFolder(spark, data_dir).actor_lists()
    return lists.filter(lists["list_name"] == list_name).select(
        lists["person"].alias("node")
    )
