"""Growth of an actor's neighbourhood as archives are combined.

A sender's neighbours are its recipients, and a receiver's neighbours are its senders. All unknown
neighbours count as one. Neighbours are counted but never collected into arrays, so a high-degree
actor is aggregated to one row per role and layer before any per-actor window function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.values import record, zero_if_null
from letterweave.operators.edge_overlap import collect_layer_weights_by_pair
from letterweave.operators.layers import LAYER
from letterweave.operators.network import (
    HIGH_DEGREE,
    RECEIVER,
    SENDER,
    explode_endpoints,
    filter_incident_edges,
    multilayer_edges,
    role_weights,
)
from letterweave.operators.shuffles import lookup
from letterweave.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class Cohort:
    """Filter criteria for the actors and roles to measure.

    ``min_layers`` and ``min_degree`` apply to an actor's rows across both roles. ``members``
    is a DataFrame with a ``node`` column, or None to include all actors.
    """

    min_layers: int = 1
    min_degree: int = 1
    members: DataFrame | None = None
    roles: Sequence[str] = (SENDER, RECEIVER)


ALL_ACTORS = Cohort()
MULTI_LAYER = Cohort(min_layers=2)
HIGH_DEGREE_MULTI_LAYER = Cohort(min_layers=2, min_degree=HIGH_DEGREE)


def _filter_by_cohort(layer_stats: DataFrame, cohort: Cohort) -> DataFrame:
    """Apply the cohort's filters to a DataFrame with one row per actor, type and layer."""
    if cohort.members is not None:
        members = cohort.members.select(F.col("node").alias("actor")).distinct()
        layer_stats = layer_stats.join(members, "actor", "semi")
    actor_window = Window.partitionBy("actor")
    in_cohort = F.col("type").isin(*cohort.roles)
    if cohort.min_layers > 1:
        in_cohort &= (
            F.array_size(F.collect_set("layer").over(actor_window)) >= cohort.min_layers
        )
    if cohort.min_degree > 1:
        in_cohort &= F.sum("weight").over(actor_window) >= cohort.min_degree
    return (
        layer_stats.withColumn("_qualifies", in_cohort)
        .filter("_qualifies")
        .drop("_qualifies")
    )


def _rank_layers_by_size() -> Column:
    role_window = Window.partitionBy("actor", "type").orderBy(
        F.desc("neighbours"), "layer"
    )
    return F.row_number().over(role_window).cast("bigint")


def primary_layer(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Return the layer with the most neighbours per actor and role, breaking ties by name."""
    return (
        explode_endpoints(multilayer_edges(edges, layer), F.col(layer).alias("layer"))
        .groupBy(F.col("node").alias("actor"), "type", "layer")
        .agg(F.count("*").alias("neighbours"))
        .select(
            "*",
            _rank_layers_by_size().alias("rank"),
            F.count("*").over(Window.partitionBy("actor", "type")).alias("n_layers"),
        )
        .filter(F.col("rank") == 1)
        .select("actor", "type", F.col("layer").alias(layer), "neighbours", "n_layers")
    )


def neighbourhood_growth(
    edges: DataFrame, cohort: Cohort = ALL_ACTORS, layer: str = LAYER
) -> DataFrame:
    """Count distinct neighbours per actor and role, with the ratio to its largest layer's count.

    ``source_rank`` is the number of layers in which the actor has that role.
    """
    # Count each neighbour only in its first layer so per-layer counts sum to the distinct total.
    is_first = (
        F.row_number().over(Window.partitionBy("source", "target").orderBy(layer)) == 1
    )
    weighted_edges = multilayer_edges(
        filter_incident_edges(edges, cohort.members), layer
    )
    flagged_edges = weighted_edges.withColumn("is_first", is_first)
    layer_stats = (
        explode_endpoints(
            flagged_edges, F.col(layer).alias("layer"), "weight", "is_first"
        )
        .groupBy(F.col("node").alias("actor"), "type", "layer")
        .agg(
            F.count("*").alias("neighbours"),
            F.count_if("is_first").alias("first_seen"),
            F.sum("weight").alias("weight"),
        )
    )
    return (
        _filter_by_cohort(layer_stats, cohort)
        .groupBy("actor", "type")
        .agg(
            F.count("*").alias("source_rank"),
            F.sum("first_seen").alias("num_correspondences"),
            (F.sum("first_seen") / F.max("neighbours")).alias("prop"),
        )
    )


def cumulative_growth(
    edges: DataFrame, cohort: Cohort = ALL_ACTORS, layer: str = LAYER
) -> DataFrame:
    """Compute the running distinct neighbour count per actor and role, largest layer first.

    Neighbours with the same set of layers are aggregated together and count as new only in the
    highest-ranked of those layers.
    """
    pairs = materialize(
        collect_layer_weights_by_pair(
            filter_incident_edges(edges, cohort.members), layer
        )
    )
    endpoints = explode_endpoints(pairs, "holdings").withColumnRenamed("node", "actor")
    layer_stats = (
        endpoints.select("actor", "type", F.inline("holdings"))
        .groupBy("actor", "type", "layer")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("weight"))
    )
    ranked_layers = _filter_by_cohort(layer_stats, cohort).withColumn(
        "source_rank", _rank_layers_by_size()
    )
    rankings = ranked_layers.groupBy("actor", "type").agg(
        F.sort_array(F.collect_list(record(rank="source_rank", layer="layer"))).alias(
            "ranking"
        )
    )
    overlap_counts = (
        endpoints.filter(F.array_size("holdings") > 1)
        .groupBy("actor", "type", F.col("holdings.layer").alias("layers"))
        .count()
    )
    later_layers = F.slice(
        F.array_intersect("ranking.layer", "layers"), 2, F.array_size("layers")
    )
    duplicate_counts = (
        lookup(overlap_counts, rankings, ["actor", "type"])
        .select("actor", "type", F.explode(later_layers).alias("layer"), "count")
        .groupBy("actor", "type", "layer")
        .agg(F.sum("count").alias("seen_before"))
    )
    cumulative_window = Window.partitionBy("actor", "type").orderBy("source_rank")
    running_total = F.sum(F.col("neighbours") - zero_if_null("seen_before")).over(
        cumulative_window
    )
    return ranked_layers.join(
        duplicate_counts, ["actor", "type", "layer"], "left"
    ).select(
        "actor",
        "type",
        "source_rank",
        F.col("layer").alias(layer),
        running_total.alias("num_correspondences"),
        (running_total / F.first("neighbours").over(cumulative_window)).alias("prop"),
    )


def actors_by_layer_count(
    edges: DataFrame, cohort: Cohort = ALL_ACTORS, layer: str = LAYER
) -> DataFrame:
    """Count actors by role and by the number of layers in which they have that role."""
    layer_stats = role_weights(filter_incident_edges(edges, cohort.members), layer)
    by_actor_role = _filter_by_cohort(
        layer_stats.withColumnRenamed("node", "actor"), cohort
    ).groupBy("actor", "type")
    return count_by_rank(by_actor_role.agg(F.count("*").alias("source_rank")))


def count_by_rank(growth: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count the actors in a growth table by ``source_rank``, role and ``extra_keys``."""
    return growth.groupBy(*extra_keys, "source_rank", "type").agg(
        F.count("*").alias("actors")
    )


def growth_quantiles(growth: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles of ``neighbourhood_growth`` per role and layer count above one.

    Quartiles come from a histogram of the ratios, so no task has to hold all of a group's actors.
    ``extra_keys`` lists additional grouping columns.
    """
    group_keys = (*extra_keys, "source_rank", "type")
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        growth.filter(F.col("source_rank") > 1)
        .groupBy(*group_keys, "prop")
        .count()
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("prop")))
        .withColumn("actors", F.sum("count").over(group_window))
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("actors") - 1) * fraction
        lower, upper = (
            F.min(F.when(F.col("up_to") > index, F.col("prop")))
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return histogram.groupBy(*group_keys, "actors").agg(
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        )
    )
