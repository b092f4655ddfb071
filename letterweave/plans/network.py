"""Jobs that build the multilayer network and compute degree metrics.

``actor_list`` restricts a job to the actors on the named researcher's list. ``layer`` is the
column that identifies the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.operators import network
from letterweave.operators.layers import LAYER
from letterweave.operators.network import HIGH_DEGREE
from letterweave.plans.inputs import layered_edges, load_actor_list
from letterweave.sources.readers import DataFolder


def multilayer_edges(
    spark: SparkSession, data_dir: str, layer: str = LAYER
) -> DataFrame:
    """Aggregate letters into one weighted edge per sender, recipient and archive."""
    return network.multilayer_edges(layered_edges(spark, data_dir), layer)


def node_degrees(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Compute every actor's weighted and unweighted degrees."""
    members = load_actor_list(spark, data_dir, actor_list)
    return network.node_degrees(layered_edges(spark, data_dir), layer, members)


def degree_distribution(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Count all actors and multi-archive actors by unweighted degree."""
    members = load_actor_list(spark, data_dir, actor_list)
    return network.degree_distribution(layered_edges(spark, data_dir), members, layer)


def high_degree_nodes(
    spark: SparkSession, data_dir: str, high_degree: int = HIGH_DEGREE
) -> DataFrame:
    """Rank the actors who sent or received at least ``high_degree`` letters."""
    return network.high_degree_nodes(DataFolder(spark, data_dir).edges(), high_degree)


def multi_layer_nodes(
    spark: SparkSession, data_dir: str, layer: str = LAYER
) -> DataFrame:
    """List the actors with letters in multiple archives."""
    return network.multi_layer_nodes(layered_edges(spark, data_dir), layer)


def multi_layer_summary(
    spark: SparkSession, data_dir: str, high_degree: int = HIGH_DEGREE
) -> DataFrame:
    """Compute counts and shares of multi-archive, one-way and high-degree actors."""
    return network.multi_layer_summary(
        layered_edges(spark, data_dir), high_degree=high_degree
    )


def multi_layer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of actors with letters in multiple archives."""
    return multi_layer_summary(spark, data_dir).select(
        "nodes", "multi_layer", "multi_layer_share"
    )


def one_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sender-only and receiver-only multi-archive actors."""
    return multi_layer_summary(spark, data_dir).select(
        "senders_only", "senders_only_share", "receivers_only", "receivers_only_share"
    )


def multi_layer_degree_split(
    spark: SparkSession, data_dir: str, high_degree: int = HIGH_DEGREE
) -> DataFrame:
    """Count the high-degree and low-degree multi-archive actors."""
    return multi_layer_summary(spark, data_dir, high_degree).select(
        "high_degree_multi", "low_degree_multi", "low_degree_multi_share"
    )


def edges_of_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the letters sent or received by the actors on researchers' lists."""
    data = DataFolder(spark, data_dir)
    edges = data.edges().select("evt", "source", "target", "datasource", "date")
    return network.edges_of_nodes(edges, data.actor_lists())
