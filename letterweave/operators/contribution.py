"""Metrics for each archive's contribution to the combined network."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.values import total
from letterweave.operators.edge_overlap import collect_layers_by_pair
from letterweave.operators.layers import LAYER
from letterweave.operators.network import SENDER, explode_endpoints, has_both_endpoints
from letterweave.sources.scratch import materialize


def source_removal_impact(edges: DataFrame) -> DataFrame:
    """Count the actors and pairs the network would lose if each layer were removed.

    Only pairs with both endpoints are counted. A weakened actor loses at least one pair but remains
    in the network.
    """
    is_pair = F.col("node").isNotNull() & F.col("other").isNotNull()
    is_pair_sender = is_pair & (F.col("type") == SENDER)
    is_single_layer = F.array_size("layers") == 1
    memberships = (
        explode_endpoints(collect_layers_by_pair(edges), "layers", keep_unknown=True)
        .withColumn(LAYER, F.explode("layers"))
        .groupBy("node", LAYER)
        .agg(
            F.count_if(is_pair_sender).alias("pairs"),
            F.count_if(is_pair_sender & is_single_layer).alias("lost_pairs"),
            F.bool_or(is_pair & is_single_layer).alias("loses_pair"),
        )
        .withColumn("elsewhere", F.count("*").over(Window.partitionBy("node")) > 1)
    )
    return memberships.groupBy(LAYER).agg(
        F.count("node").alias("actors"),
        F.sum("pairs").alias("pairs"),
        F.count_if(F.col("node").isNotNull() & ~F.col("elsewhere")).alias(
            "lost_actors"
        ),
        F.sum("lost_pairs").alias("lost_pairs"),
        F.count_if(F.col("loses_pair") & F.col("elsewhere")).alias("weakened_actors"),
    )


def reciprocity_gain(edges: DataFrame) -> DataFrame:
    """Count each layer's directed pairs reciprocated within it, only in other layers, or not at all."""
    pair_window = Window.partitionBy("low", "high")
    directions = (
        edges.filter(F.col("source") != F.col("target"))
        .groupBy(
            F.least("source", "target").alias("low"),
            F.greatest("source", "target").alias("high"),
            LAYER,
        )
        .agg(
            F.bool_or(F.col("source") < F.col("target")).alias("up"),
            F.bool_or(F.col("source") > F.col("target")).alias("down"),
        )
        .withColumn(
            "mutual", F.max("up").over(pair_window) & F.max("down").over(pair_window)
        )
    )
    is_mutual_in_layer = F.col("up") & F.col("down")
    return (
        directions.groupBy(LAYER)
        .agg(
            (F.count("*") + F.count_if(is_mutual_in_layer)).alias("pairs"),
            (2 * F.count_if(is_mutual_in_layer)).alias("answered_within"),
            F.count_if(F.col("mutual") & ~is_mutual_in_layer).alias(
                "answered_elsewhere"
            ),
            F.count_if(~F.col("mutual")).alias("unanswered"),
        )
        .withColumn("gain", F.col("answered_elsewhere") / F.col("pairs"))
    )


def _incremental_coverage(layer_sets: DataFrame, order: Sequence[str]) -> DataFrame:
    """Count each layer's pairs, grouped by the first layer in ``order`` that covers them."""
    first_layer = F.get(
        F.array_intersect(F.lit(list(order)).cast("array<string>"), "layers"), 0
    )
    return (
        layer_sets.withColumn("covered_by", first_layer)
        .select(F.explode("layers").alias(LAYER), "covered_by", "pairs")
        .groupBy(LAYER, "covered_by")
        .agg(F.sum("pairs").alias("pairs"))
    )


def _correct_greedy_order(
    order: list[str], coverage: Mapping[tuple[str, str], int]
) -> list[str]:
    """Keep the valid greedy prefix of ``order`` and sort the rest by marginal gain at that step."""
    gain = Counter()
    for (layer, _), pair_count in coverage.items():
        gain[layer] += pair_count
    for step in range(len(gain)):
        ranked_layers = sorted(gain, key=lambda layer: (-gain[layer], layer))
        if order[step : step + 1] != ranked_layers[:1]:
            return order[:step] + ranked_layers
        gain = {
            layer: gain[layer] - coverage.get((layer, order[step]), 0)
            for layer in ranked_layers[1:]
        }
    return order


def greedy_source_order(edges: DataFrame) -> DataFrame:
    """Order the layers so that each adds the most uncovered pairs, breaking ties by name.

    Pair counts are pre-aggregated by layer set. Each pass over those counts builds a layer-by-layer
    coverage matrix, which is used to validate the whole proposed order and correct its first
    non-greedy choice. This usually converges in a few passes.
    """
    pair_count = F.count_if(has_both_endpoints()).alias("pairs")
    layer_sets = materialize(
        collect_layers_by_pair(edges).groupBy("layers").agg(pair_count)
    )
    order, proposed = None, []
    while proposed != order:
        order = proposed
        coverage = {
            (layer, covered_by): n
            for layer, covered_by, n in _incremental_coverage(
                layer_sets, order
            ).collect()
        }
        proposed = _correct_greedy_order(order, coverage)

    step_window = Window.orderBy("step")
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_pairs = F.sum("new_pairs").over(step_window)
    return (
        _incremental_coverage(layer_sets, order)
        .groupBy(LAYER)
        .agg(
            total(F.when(F.col(LAYER) == F.col("covered_by"), F.col("pairs"))).alias(
                "new_pairs"
            )
        )
        .withColumn(
            "step", F.array_position(F.lit(order).cast("array<string>"), F.col(LAYER))
        )
        .select(
            LAYER,
            F.col("step").cast("int"),
            "new_pairs",
            cumulative_pairs.alias("covered_pairs"),
            F.try_divide(cumulative_pairs, F.sum("new_pairs").over(full_window)).alias(
                "covered_share"
            ),
        )
    )
