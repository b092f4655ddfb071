"""Jobs that measure how actors' neighbourhoods grow when archives are combined.

``actor_list`` names a researcher-defined list that overrides the job's default cohort. ``layer``
is the column that identifies the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.operators import growth
from letterweave.operators.growth import HIGH_DEGREE_MULTI_LAYER, MULTI_LAYER, Cohort
from letterweave.operators.layers import LAYER
from letterweave.operators.network import RECEIVER, SENDER
from letterweave.plans.inputs import layered_edges, load_actor_list

SENDERS = Cohort(roles=(SENDER,))
RECEIVERS = Cohort(roles=(RECEIVER,))


def _load_edges_and_cohort(
    spark: SparkSession, data_dir: str, usual: Cohort, actor_list: str
) -> tuple[DataFrame, Cohort]:
    members = load_actor_list(spark, data_dir, actor_list)
    cohort = usual if members is None else Cohort(members=members, roles=usual.roles)
    return layered_edges(spark, data_dir), cohort


def primary_layer(spark: SparkSession, data_dir: str, layer: str = LAYER) -> DataFrame:
    """Find the archive in which each actor has the most correspondents."""
    return growth.primary_layer(layered_edges(spark, data_dir), layer)


def growth_out(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Measure growth in each sender's recipient count from its primary archive to all archives."""
    return growth.neighbourhood_growth(
        *_load_edges_and_cohort(spark, data_dir, SENDERS, actor_list), layer
    )


def growth_in(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Measure growth in each recipient's sender count from its primary archive to all archives."""
    return growth.neighbourhood_growth(
        *_load_edges_and_cohort(spark, data_dir, RECEIVERS, actor_list), layer
    )


def growth_both_roles(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Measure neighbourhood growth for multi-archive actors, as senders and as receivers."""
    return growth.neighbourhood_growth(
        *_load_edges_and_cohort(spark, data_dir, MULTI_LAYER, actor_list), layer
    )


def cumulative_growth_out(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Compute each sender's cumulative distinct recipient count as each archive is added."""
    return growth.cumulative_growth(
        *_load_edges_and_cohort(spark, data_dir, SENDERS, actor_list), layer
    )


def cumulative_growth_in(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Compute each recipient's cumulative distinct sender count as each archive is added."""
    return growth.cumulative_growth(
        *_load_edges_and_cohort(spark, data_dir, RECEIVERS, actor_list), layer
    )


def cumulative_growth(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Compute multi-archive actors' cumulative neighbourhood sizes as each archive is added."""
    return growth.cumulative_growth(
        *_load_edges_and_cohort(spark, data_dir, MULTI_LAYER, actor_list), layer
    )


def actors_by_layer_count(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Count multi-archive actors by archive count and role (sender or receiver)."""
    return growth.actors_by_layer_count(
        *_load_edges_and_cohort(spark, data_dir, MULTI_LAYER, actor_list), layer
    )


def growth_quantiles(
    spark: SparkSession, data_dir: str, actor_list: str = "", layer: str = LAYER
) -> DataFrame:
    """Compute growth quartiles for high-degree multi-archive actors by archive count and role."""
    edges, cohort = _load_edges_and_cohort(
        spark, data_dir, HIGH_DEGREE_MULTI_LAYER, actor_list
    )
    return growth.growth_quantiles(growth.neighbourhood_growth(edges, cohort, layer))
