"""Jobs that measure overlap between archives and each archive's contribution to the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.operators import contribution, edge_overlap, layers, node_overlap
from letterweave.operators.layers import SHORT_LABEL
from letterweave.plans.inputs import labelled_edges, layered_edges, nodes_with_arrays
from letterweave.sources.readers import DataFolder
from letterweave.sources.scratch import materialize, materialize_with_stats


def layer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archives' short labels by descending letter count."""
    return layers.layer_order(labelled_edges(spark, data_dir))


def shared_pairs(
    spark: SparkSession, data_dir: str, layer: str = SHORT_LABEL
) -> DataFrame:
    """Count the sender-recipient pairs shared by each pair of archives."""
    return edge_overlap.shared_pairs(labelled_edges(spark, data_dir), layer)


def shared_letters(
    spark: SparkSession, data_dir: str, layer: str = SHORT_LABEL
) -> DataFrame:
    """Estimate the number of letters potentially shared by each pair of archives."""
    return edge_overlap.shared_letters(labelled_edges(spark, data_dir), layer)


def shared_letters_total(
    spark: SparkSession, data_dir: str, layer: str = SHORT_LABEL
) -> DataFrame:
    """Estimate the total number of letters potentially shared between archives."""
    return edge_overlap.shared_letters_total(labelled_edges(spark, data_dir), layer)


def _build_triangular_matrix(
    weights: DataFrame, order: DataFrame, wide: bool
) -> DataFrame:
    matrix = edge_overlap.overlap_matrix(weights, materialize_with_stats(order))
    return edge_overlap.pivot_matrix(materialize(matrix)) if wide else matrix


def overlap_matrix(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Build a lower triangular matrix of shared pairs, pivoted by archive if ``wide``."""
    return _build_triangular_matrix(
        shared_pairs(spark, data_dir), layer_order(spark, data_dir), wide
    )


def shared_letters_matrix(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Build a lower triangular matrix of shared letters, pivoted by archive if ``wide``."""
    return _build_triangular_matrix(
        shared_letters(spark, data_dir), layer_order(spark, data_dir), wide
    )


def layer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and exclusive actors per archive, based on each actor's listed sources."""
    return node_overlap.layer_sizes(nodes_with_arrays(spark, data_dir))


def exclusive_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of exclusive actors for each archive that has letters."""
    nodes = nodes_with_arrays(spark, data_dir)
    return node_overlap.exclusive_nodes(nodes, layered_edges(spark, data_dir))


def shared_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actors shared by each pair of archives."""
    return node_overlap.shared_nodes(nodes_with_arrays(spark, data_dir))


def layer_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity and distance for each pair of archives with shared actors."""
    return node_overlap.layer_jaccard(nodes_with_arrays(spark, data_dir))


def layer_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each archive's actors that also appear in each other archive."""
    return node_overlap.layer_containment(nodes_with_arrays(spark, data_dir))


def layer_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chord-diagram matrix of actors shared between archives."""
    labels = DataFolder(spark, data_dir).labels()
    return node_overlap.layer_flow_matrix(nodes_with_arrays(spark, data_dir), labels)


def source_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of removing each archive from the combined network."""
    return contribution.source_removal_impact(layered_edges(spark, data_dir))


def reciprocity_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's sender-recipient pairs that are reciprocated only in other archives."""
    return contribution.reciprocity_gain(layered_edges(spark, data_dir))


def greedy_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order archives greedily by the number of new sender-recipient pairs each one adds."""
    return contribution.greedy_source_order(layered_edges(spark, data_dir))
