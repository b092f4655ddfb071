"""Approximate statistics from fixed-size, mergeable sketches, to profile huge snapshots quickly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import zero_if_null
from letterweave.operators.layers import LAYER, matrix_cells
from letterweave.operators.network import explode_endpoints
from letterweave.operators.ranking import number_layers
from letterweave.operators.reshaping import roll_up

# 2**14 HyperLogLog registers give a standard error of 0.8%.
COUNT_PRECISION = 14
# A theta sketch of 2**16 hashes takes about 512 kB and has a standard error of 0.4%.
OVERLAP_PRECISION = 16
# A quantile's rank error is at most the number of actors divided by this value.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)


def _hash_column(name: str) -> Column:
    """Hash a column, preserving nulls. Sketches would otherwise skip empty strings."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def approx_source_counts(
    edges: DataFrame, precision: int = COUNT_PRECISION
) -> DataFrame:
    """Count rows and estimate distinct letters, actors and pairs, per layer and overall.

    The overall row has a null layer. The sketches are built in a single scan, and the raw rows are
    never shuffled.
    """

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(value, precision)

    sketches = {
        "letters": build_sketch(_hash_column("evt")),
        "actors": F.hll_union(
            build_sketch(_hash_column("source")), build_sketch(_hash_column("target"))
        ),
        "pairs": build_sketch(F.xxhash64("source", F.col("source").isNull(), "target")),
    }
    return roll_up(
        edges,
        [LAYER],
        measures=[sketch.alias(name) for name, sketch in sketches.items()],
        merged=[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketches
        ],
    ).drop("depth")


def actor_sketches(edges: DataFrame, precision: int = OVERLAP_PRECISION) -> DataFrame:
    """Build a theta ``sketch`` of the actors in each layer, omitting layers with no actors."""
    return (
        explode_endpoints(edges, LAYER)
        .groupBy(LAYER)
        .agg(F.theta_sketch_agg(_hash_column("node"), precision).alias("sketch"))
    )


def approx_layer_overlap(
    sketches: DataFrame, precision: int = OVERLAP_PRECISION
) -> DataFrame:
    """Estimate the shared actor count and Jaccard similarity for each pair of layers.

    ``sketches`` may be a union of several ``actor_sketches`` results, so a new archive or batch
    can be compared without rescanning the earlier letters.
    """
    merged = sketches.groupBy(F.col(LAYER).alias("layer")).agg(
        F.theta_union_agg("sketch", precision).alias("sketch")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", precision)
    )
    return (
        matrix_cells(number_layers(merged, "layer"), lower_triangle=True)
        .filter(F.col("position_b") < F.col("position_a"))
        .select(
            F.col("layer_b").alias("layer_a"),
            F.col("layer_a").alias("layer_b"),
            intersection_size.alias("shared_actors"),
            F.least(
                zero_if_null(F.try_divide(intersection_size, union_size)), F.lit(1.0)
            ).alias("similarity"),
        )
    )


def approx_degree_quantiles(
    edges: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of actor degree (edge rows per actor) within each layer."""
    degrees = F.percentile_approx("count", [p / 100 for p in percentiles], accuracy)
    return (
        explode_endpoints(edges, LAYER)
        .groupBy(LAYER, "node")
        .count()
        .groupBy(LAYER)
        .agg(F.count("*").alias("actors"), degrees.alias("degree"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(LAYER, "actors", F.inline(F.arrays_zip("percentile", "degree")))
        .select(LAYER, "percentile", "actors", "degree")
    )
