"""Graph analysis jobs for the combined network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.graph import (
    communities,
    components,
    cores,
    distances,
    pagerank,
    similarity,
    triangles,
)
from letterweave.operators.node_merging import merge_nodes
from letterweave.plans.inputs import layered_edges, nodes_with_arrays
from letterweave.sources.readers import DataFolder
from letterweave.sources.tables import save_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the network."""
    return components.connected_components(DataFolder(spark, data_dir).edges())


def connectivity_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archive's connected components before and after merging the archives."""
    return components.connectivity_gain(layered_edges(spark, data_dir))


def same_as_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of unmerged actors connected by shared authority links."""
    return components.same_as_clusters(nodes_with_arrays(spark, data_dir))


def merge_same_actors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the edge snapshot so that actors connected by authority links share one ID."""
    edges = DataFolder(spark, data_dir).edges()
    clusters = same_as_clusters(spark, data_dir)
    return save_table(components.merge_same_actors(edges, clusters), output)


def merged_actor_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the node snapshot with actors connected by authority links merged into one row."""
    nodes = DataFolder(spark, data_dir).nodes()
    clusters = same_as_clusters(spark, data_dir)
    return save_table(merge_nodes(nodes, clusters), output)


def triangle_closure_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each actor's triangles, and those that appear only when archives are merged."""
    return triangles.triangle_closure_gain(layered_edges(spark, data_dir))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's shortest-path distance, in hops, from each researcher's actor list."""
    actor_lists = DataFolder(spark, data_dir).actor_lists()
    return distances.hop_distances(layered_edges(spark, data_dir), actor_lists)


def actor_pagerank(
    spark: SparkSession, data_dir: str, damping: float = pagerank.DAMPING
) -> DataFrame:
    """Compute each actor's PageRank over the sender-to-recipient edges."""
    return pagerank.actor_pagerank(DataFolder(spark, data_dir).edges(), damping)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers to distinguish the densely connected core from the periphery."""
    return cores.core_numbers(DataFolder(spark, data_dir).edges())


def correspondence_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected actors and report the archives that each spans."""
    return communities.correspondence_communities(layered_edges(spark, data_dir))


def similar_actor_pairs(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = similarity.MIN_SIMILARITY,
) -> DataFrame:
    """Find candidate duplicate actors by the Jaccard similarity of their correspondents."""
    return similarity.similar_actor_pairs(
        DataFolder(spark, data_dir).edges(), min_similarity
    )
