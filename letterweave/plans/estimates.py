"""Jobs that approximate metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.graph import betweenness, reach
from letterweave.operators import sketches
from letterweave.plans.inputs import layered_edges
from letterweave.sources.folders import new_work_folder
from letterweave.sources.tables import save_table


def approx_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct letters, actors and correspondences per archive and overall."""
    return sketches.approx_source_counts(layered_edges(spark, data_dir))


def approx_layer_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch of each archive's actors and use the sketches to estimate their overlap."""
    actor_sketches = sketches.actor_sketches(layered_edges(spark, data_dir))
    saved_sketches = save_table(
        actor_sketches, output or new_work_folder(spark, "sketches")
    )
    return sketches.approx_layer_overlap(saved_sketches)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of letters per actor in each archive."""
    return sketches.approx_degree_quantiles(layered_edges(spark, data_dir))


def approx_two_hop_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth of each actor's two-hop neighbourhood when archives are merged."""
    return reach.approx_two_hop_growth(layered_edges(spark, data_dir))


def broker_betweenness(
    spark: SparkSession, data_dir: str, pairs: int = betweenness.PAIRS
) -> DataFrame:
    """Estimate actors' betweenness centrality in the combined network."""
    return betweenness.broker_betweenness(layered_edges(spark, data_dir), pairs)
