"""Helpers for building layer pairs and matrices.

A layer is an archive. It is the only dimension whose cardinality does not grow with the number of
letters, so a group can be aggregated to one entry per layer and processed within a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import record, zero_if_null
from letterweave.operators.ranking import number_layers

LAYER = "datasource"
SHORT_LABEL = "short_sources"


def explode_layer_pairs(
    df: DataFrame, array_col: str, with_itself: bool = False
) -> DataFrame:
    """Explode a sorted array with one entry per layer into one row per pair (``a``, ``b``)."""
    start = F.col("_place") + (1 if with_itself else 2)
    return (
        df.select("*", F.posexplode(array_col).alias("_place", "a"))
        .withColumn("b", F.explode(F.slice(array_col, start, F.array_size(array_col))))
        .drop("_place", array_col)
    )


def layer_order(edges: DataFrame, label_col: str = SHORT_LABEL) -> DataFrame:
    """Rank labels by their largest layer's letter count, returning ``layer`` and ``position``."""
    letter_counts = edges.groupBy(LAYER, F.col(label_col).alias("layer")).agg(
        F.count_distinct("evt").alias("letters")
    )
    min_positions = (
        number_layers(letter_counts, F.desc("letters"), LAYER)
        .groupBy("layer")
        .agg(F.min("position").alias("first"))
    )
    return number_layers(min_positions, "first").drop("first")


def matrix_cells(layers: DataFrame, lower_triangle: bool = False) -> DataFrame:
    """Generate one row per matrix cell from layers numbered by ``position``.

    Each column of ``layers`` appears twice, suffixed ``_a`` for the row and ``_b`` for the column.
    """
    layer_structs = layers.select("position", F.struct("*").alias("layer"))
    matrix_rows = layer_structs.select(
        F.col("layer").alias("a"),
        F.explode(F.sequence(F.lit(1), "position")).alias("position"),
    )
    cells = matrix_rows.join(layer_structs.withColumnRenamed("layer", "b"), "position")
    if not lower_triangle:
        symmetric_pairs = F.array(record(a="a", b="b"), record(a="b", b="a"))
        cells = cells.select(F.inline(F.array_distinct(symmetric_pairs)))
    return cells.select(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for name in layers.columns
            for side in "ab"
        )
    )


def fill_matrix(
    weights: DataFrame, layers: DataFrame, lower_triangle: bool = False
) -> DataFrame:
    """Build a symmetric matrix from ``layer_a <= layer_b`` weights, with 0 for missing cells."""
    pair_weights = weights.select(
        F.array("layer_a", "layer_b").alias("_pair"), "weight"
    )
    return (
        matrix_cells(layers, lower_triangle)
        .withColumn("_pair", F.sort_array(F.array("layer_a", "layer_b")))
        .join(pair_weights, "_pair", "left")
        .withColumn("weight", zero_if_null("weight"))
        .drop("_pair")
    )
