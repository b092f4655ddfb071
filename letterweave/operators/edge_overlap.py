"""Edge overlap between archives, based on shared sender-recipient pairs.

Pairs are directed, and null endpoints are treated as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import record, sorted_set, total
from letterweave.operators.layers import LAYER, fill_matrix, explode_layer_pairs
from letterweave.operators.network import multilayer_edges
from letterweave.operators.shuffles import aggregate_by_keys


def collect_layers_by_pair(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Return each distinct pair with a sorted array of the ``layers`` that contain it."""
    return aggregate_by_keys(
        edges, ["source", "target"], sorted_set(layer).alias("layers")
    )


def collect_layer_weights_by_pair(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Return each distinct pair with ``holdings``, a sorted array of ``struct<layer, weight>``."""
    layer_weights = F.sort_array(F.collect_list(record(layer=layer, weight="weight")))
    return aggregate_by_keys(
        multilayer_edges(edges, layer),
        ["source", "target"],
        layer_weights.alias("holdings"),
    )


def shared_pairs(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Count the pairs shared by every two layers. The diagonal holds each layer's own pair count."""
    layer_sets = collect_layers_by_pair(edges, layer).groupBy("layers").count()
    return (
        explode_layer_pairs(layer_sets, "layers", with_itself=True)
        .groupBy(F.col("a").alias("layer_a"), F.col("b").alias("layer_b"))
        .agg(F.sum("count").alias("weight"))
    )


def _count_shared_letters(edges: DataFrame, layer: str) -> DataFrame:
    pairs = collect_layer_weights_by_pair(edges, layer).select(
        "holdings", F.array_min("holdings.weight").alias("smallest")
    )
    return (
        explode_layer_pairs(pairs, "holdings")
        .groupBy(F.col("a.layer").alias("layer_a"), F.col("b.layer").alias("layer_b"))
        .agg(
            F.sum("smallest").alias("weight"),
            F.sum(F.least("a.weight", "b.weight")).alias("pairwise_weight"),
        )
    )


def shared_letters(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Estimate how many letters every two layers could share, based on their common pairs.

    ``weight`` sums each pair's minimum weight across all layers that contain it, while
    ``pairwise_weight`` sums its minimum across just these two layers. On the diagonal, both equal
    the layer's distinct letter count.
    """
    letter_counts = edges.groupBy(layer).agg(F.count_distinct("evt").alias("letters"))
    return _count_shared_letters(edges, layer).union(
        letter_counts.select(layer, layer, "letters", "letters")
    )


def shared_letters_total(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Return a single row with the off-diagonal sums of both ``shared_letters`` weights."""
    return _count_shared_letters(edges, layer).agg(
        total("weight").alias("weight"),
        total("pairwise_weight").alias("pairwise_weight"),
    )


def overlap_matrix(weights: DataFrame, order: DataFrame) -> DataFrame:
    """Build the zero-filled lower triangle of ``weights``, using an ``order`` from ``layer_order``."""
    return fill_matrix(weights, order, lower_triangle=True).select(
        F.col("layer_a").alias("row_label"),
        F.col("layer_b").alias("col_label"),
        F.col("position_a").alias("row_position"),
        F.col("position_b").alias("col_position"),
        "weight",
    )


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot an overlap matrix to one column per label, in order, with nulls above the diagonal."""
    diagonal = matrix.filter(F.col("row_position") == F.col("col_position"))
    headers = sorted(diagonal.select("col_position", "col_label").collect())
    pivot_columns = (
        F.max(F.when(F.col("col_position") == position, F.col("weight"))).alias(label)
        for position, label in headers
    )
    return (
        matrix.groupBy("row_position")
        .agg(F.first("row_label").alias("row_label"), *pivot_columns)
        .orderBy("row_position")
    )
