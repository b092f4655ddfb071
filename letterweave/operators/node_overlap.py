"""Overlap between archives, measured by shared actors.

Each row of the cleaned node table is a node, and its layers are the distinct elements of
``sources``. Nodes are pre-aggregated by layer set before layer pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.values import total, zero_if_null
from letterweave.operators.cleaning import add_short_labels
from letterweave.operators.layers import (
    LAYER,
    SHORT_LABEL,
    fill_matrix,
    explode_layer_pairs,
)
from letterweave.operators.ranking import number_layers


def _count_by_layer_set(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy(
        F.sort_array(F.array_distinct("sources")).alias("layers")
    ).count()


def layer_sizes(nodes: DataFrame) -> DataFrame:
    """Count each layer's total ``nodes`` and the ``unique_nodes`` exclusive to it."""
    exclusive_count = F.when(F.array_size("layers") == 1, F.col("count"))
    return (
        _count_by_layer_set(nodes)
        .select(
            F.explode("layers").alias(LAYER), "count", exclusive_count.alias("alone")
        )
        .groupBy(LAYER)
        .agg(F.sum("count").alias("nodes"), total("alone").alias("unique_nodes"))
    )


def exclusive_nodes(nodes: DataFrame, layers: DataFrame) -> DataFrame:
    """Compute the share of nodes found in no other layer for each ``datasource`` in ``layers``."""
    requested_layers = layers.select(LAYER).distinct()
    return requested_layers.join(layer_sizes(nodes), LAYER, "left").select(
        LAYER,
        zero_if_null("unique_nodes").alias("unique_nodes"),
        zero_if_null("nodes").alias("number_of_nodes"),
        (F.col("unique_nodes") / F.col("nodes")).alias("prop"),
    )


def shared_nodes(nodes: DataFrame, with_itself: bool = False) -> DataFrame:
    """Count shared nodes as ``weight`` for each pair of overlapping layers."""
    return (
        explode_layer_pairs(_count_by_layer_set(nodes), "layers", with_itself)
        .groupBy(F.col("a").alias("layer_a"), F.col("b").alias("layer_b"))
        .agg(F.sum("count").alias("weight"))
    )


def layer_jaccard(nodes: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and distance for each pair of layers that share nodes."""
    layer_size = F.max(F.when(F.col("layer_a") == F.col("layer_b"), F.col("weight")))
    size_cols = {
        f"nodes_{side}": layer_size.over(Window.partitionBy(f"layer_{side}"))
        for side in "ab"
    }
    union_size = F.col("nodes_a") + F.col("nodes_b") - F.col("weight")
    return (
        shared_nodes(nodes, with_itself=True)
        .withColumns(size_cols)
        .filter(F.col("layer_a") < F.col("layer_b"))
        .withColumn("similarity", F.col("weight") / union_size)
        .withColumn("distance", (union_size - F.col("weight")) / union_size)
    )


def _shared_node_matrix(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    layers = number_layers(
        sizes.withColumnRenamed(LAYER, "layer"), F.desc("nodes"), "layer"
    )
    return fill_matrix(shared_nodes(nodes), layers)


def layer_containment(nodes: DataFrame) -> DataFrame:
    """Compute the share of ``layer_a`` nodes also in ``layer_b`` for every ordered layer pair.

    The diagonal is 0.
    """
    return _shared_node_matrix(nodes, layer_sizes(nodes)).select(
        "layer_a", "layer_b", (F.col("weight") / F.col("nodes_a")).alias("share")
    )


def layer_flow_matrix(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a chord diagram matrix of shared node counts, with exclusive counts on the diagonal."""
    diagonal_weight = F.when(
        F.col("layer_a") == F.col("layer_b"), F.col("unique_nodes_a")
    )
    return _shared_node_matrix(
        nodes, add_short_labels(layer_sizes(nodes), labels)
    ).select(
        "layer_a",
        "layer_b",
        *(
            F.coalesce(f"{SHORT_LABEL}_{side}", f"layer_{side}").alias(f"short_{side}")
            for side in "ab"
        ),
        "position_a",
        "position_b",
        "nodes_a",
        diagonal_weight.otherwise(F.col("weight")).alias("weight"),
    )
