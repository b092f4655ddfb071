"""Multilayer actor network and degree metrics.

Null is not a node, but a letter with one null endpoint still counts towards the other endpoint.
Analyses that need only endpoints and layers also accept the output of ``multilayer_edges``, so
that aggregation can be computed once and reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import sorted_set, total
from letterweave.operators.layers import LAYER
from letterweave.operators.ranking import number_rows
from letterweave.operators.shuffles import aggregate_by_keys, lookup

SENDER = "sender"
RECEIVER = "receiver"
HIGH_DEGREE = 10


def explode_endpoints(
    edges: DataFrame, *columns: Column | str, keep_unknown: bool = False
) -> DataFrame:
    """Emit one row per edge endpoint with ``node``, its role ``type`` and the ``other`` endpoint."""
    source, target = F.col("source"), F.col("target")
    stack_expr = F.stack(
        F.lit(2), source, F.lit(SENDER), target, target, F.lit(RECEIVER), source
    )
    endpoints = edges.select(stack_expr.alias("node", "type", "other"), *columns)
    return endpoints if keep_unknown else endpoints.filter(F.col("node").isNotNull())


def has_both_endpoints() -> Column:
    """Return a condition that is true when both sender and recipient are non-null."""
    return F.col("source").isNotNull() & F.col("target").isNotNull()


def _row_weight(edges: DataFrame) -> Column:
    """Return the ``weight`` column for pre-aggregated edges, or 1 for raw letter rows."""
    is_aggregated = "weight" in edges.columns and "evt" not in edges.columns
    return (F.col("weight") if is_aggregated else F.lit(1)).alias("weight")


def multilayer_edges(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Aggregate to one directed edge per sender, recipient and layer, weighted by row count."""
    weighted_edges = edges.select("source", "target", layer, _row_weight(edges))
    return weighted_edges.groupBy("source", "target", layer).agg(
        F.sum("weight").alias("weight")
    )


def role_weights(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Count letter rows as ``weight`` per ``node``, role ``type`` and ``layer``."""
    endpoints = explode_endpoints(
        edges, F.col(layer).alias("layer"), _row_weight(edges)
    )
    return endpoints.groupBy("node", "type", "layer").agg(
        F.sum("weight").alias("weight")
    )


def _weighted_degrees() -> list[Column]:
    is_sender = F.col("type") == SENDER
    return [
        total(F.when(is_sender, F.col("weight"))).alias("weighted_out"),
        total(F.when(~is_sender, F.col("weight"))).alias("weighted_in"),
        F.sum("weight").alias("weighted_degree"),
    ]


def node_profiles(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Return each node's sorted ``layers``, layer count and weighted degrees."""
    layers = sorted_set("layer").alias("layers")
    profiles = aggregate_by_keys(
        role_weights(edges, layer), ["node"], layers, *_weighted_degrees()
    )
    return profiles.withColumn("n_layers", F.array_size("layers").cast("bigint"))


def node_degrees(
    edges: DataFrame, layer: str = LAYER, nodes: DataFrame | None = None
) -> DataFrame:
    """Compute each node's weighted degrees (row counts) and ``degree`` (edge count).

    If ``nodes`` is given, the output is filtered to the values in its ``node`` column.
    """
    endpoints = explode_endpoints(
        multilayer_edges(filter_incident_edges(edges, nodes), layer), "weight"
    )
    degrees = endpoints.groupBy("node").agg(
        *_weighted_degrees(), F.count("*").alias("degree")
    )
    return degrees if nodes is None else degrees.join(nodes, "node", "semi")


def multi_layer_nodes(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Return nodes in multiple layers, classified as sender only, receiver only or both."""
    direction = (
        F.when(F.col("weighted_in") == 0, "sender_only")
        .when(F.col("weighted_out") == 0, "receiver_only")
        .otherwise("both")
    )
    return (
        node_profiles(edges, layer)
        .filter(F.col("n_layers") > 1)
        .select("node", "layers", "n_layers", direction.alias("direction"))
    )


def multi_layer_summary(
    edges: DataFrame, layer: str = LAYER, high_degree: int = HIGH_DEGREE
) -> DataFrame:
    """Return one row with counts and shares of multi-layer, one-way and high-degree nodes."""
    is_multi_layer = F.col("n_layers") > 1
    is_high_degree = F.col("weighted_degree") >= high_degree
    node_count = F.count("*")
    multi_layer_count = F.count_if(is_multi_layer)

    def count_with_share(
        name: str, condition: Column, denominator: Column
    ) -> tuple[Column, Column]:
        count = F.count_if(condition)
        return count.alias(name), F.try_divide(count, denominator).alias(
            f"{name}_share"
        )

    return node_profiles(edges, layer).agg(
        node_count.alias("nodes"),
        *count_with_share("multi_layer", is_multi_layer, node_count),
        *count_with_share("high_degree", is_high_degree, node_count),
        *count_with_share(
            "senders_only",
            is_multi_layer & (F.col("weighted_in") == 0),
            multi_layer_count,
        ),
        *count_with_share(
            "receivers_only",
            is_multi_layer & (F.col("weighted_out") == 0),
            multi_layer_count,
        ),
        F.count_if(is_multi_layer & is_high_degree).alias("high_degree_multi"),
        *count_with_share(
            "low_degree_multi", is_multi_layer & ~is_high_degree, multi_layer_count
        ),
    )


def degree_distribution(
    edges: DataFrame, nodes: DataFrame | None = None, layer: str = LAYER
) -> DataFrame:
    """Count all nodes and multi-layer nodes per unweighted degree.

    If ``nodes`` is given, only the values in its ``node`` column are counted. Degrees always
    reflect the full network.
    """
    degrees = (
        explode_endpoints(
            multilayer_edges(filter_incident_edges(edges, nodes), layer), layer
        )
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.count_distinct(layer).alias("n_layers"))
    )
    if nodes is not None:
        degrees = degrees.join(nodes.select("node").distinct(), "node", "semi")
    return degrees.groupBy("degree").agg(
        F.count("*").alias("nodes"),
        F.count_if(F.col("n_layers") > 1).alias("multi_layer_nodes"),
    )


def high_degree_nodes(edges: DataFrame, high_degree: int = HIGH_DEGREE) -> DataFrame:
    """Return nodes with a weighted degree of at least ``high_degree``, ranked highest first."""
    degrees = (
        explode_endpoints(edges, _row_weight(edges))
        .groupBy("node")
        .agg(*_weighted_degrees())
    )
    return rank_by_degree(degrees.filter(F.col("weighted_degree") >= high_degree))


def rank_by_degree(degrees: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``position`` by descending ``weighted_degree``."""
    return number_rows(
        degrees.select("node", "weighted_degree"), F.desc("weighted_degree"), "node"
    )


def filter_incident_edges(edges: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """Keep edges with an endpoint in ``nodes.node``, or all edges if ``nodes`` is None."""
    if nodes is None:
        return edges
    node_lookup = nodes.select("node", F.lit(True)).distinct()
    flagged_edges = edges
    for endpoint in ("source", "target"):
        flagged_edges = lookup(
            flagged_edges,
            node_lookup.toDF(endpoint, f"_{endpoint}_listed"),
            [endpoint],
            "left",
        )
    return flagged_edges.filter(
        F.col("_source_listed") | F.col("_target_listed")
    ).select(*edges.columns)


def edges_of_nodes(edges: DataFrame, person_lists: DataFrame) -> DataFrame:
    """Return the edges each listed ``person`` sent or received, with ``list_name`` and ``type``."""
    members = person_lists.select("list_name", F.col("person").alias("node")).distinct()
    endpoints = explode_endpoints(edges, F.struct(*edges.columns).alias("edge"))
    return lookup(endpoints, members, ["node"]).select("list_name", "type", "edge.*")
