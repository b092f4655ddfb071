"""Layer overlap for an arbitrary column, which may be nullable and have millions of values.

Unlike the archive analyses, these operators never collect the layers of a pair or an actor into
a single row. Inputs must name their layer column ``layer``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY
from letterweave.operators.duplicates import GROUP
from letterweave.operators.network import explode_endpoints, has_both_endpoints
from letterweave.operators.shuffles import lookup, skew_join

PAIR_KEYS = ("source", "target")


def _with_layer_counts(key_layers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_layers`` to distinct (keys, layer) rows, leaving it null for single-layer keys."""
    counts = key_layers.groupBy(*keys).agg(F.count("*").alias("n_layers"))
    return lookup(key_layers, counts.filter(F.col("n_layers") > 1), keys, "left")


def _count_total_and_shared(
    df: DataFrame, keys: Sequence[str], total_col: str, shared_col: str
) -> DataFrame:
    key_layers = _with_layer_counts(df.select(*keys, "layer").distinct(), keys)
    return key_layers.groupBy("layer").agg(
        F.count("*").alias(total_col), F.count("n_layers").alias(shared_col)
    )


def linked_layers(weighted_edges: DataFrame) -> DataFrame:
    """Count shared non-null endpoint pairs per overlapping layer pair in ``multilayer_edges``."""
    complete_edges = weighted_edges.filter(has_both_endpoints()).select(
        *PAIR_KEYS, "layer"
    )
    shared = (
        _with_layer_counts(complete_edges, PAIR_KEYS)
        .dropna(subset="n_layers")
        .drop("n_layers")
    )
    return (
        skew_join(
            shared.toDF(*PAIR_KEYS, "layer_a"),
            shared.toDF(*PAIR_KEYS, "layer_b"),
            PAIR_KEYS,
        )
        .filter(F.array("layer_a") < F.array("layer_b"))
        .groupBy("layer_a", "layer_b")
        .agg(F.count("*").alias("shared_pairs"))
    )


def layer_profile(
    edges: DataFrame,
    shares: DataFrame,
    weighted_edges: DataFrame,
    layer_pairs: DataFrame,
) -> DataFrame:
    """Enrich ``shares`` with each layer's day-precision date share, totals and overlap counts."""
    is_day = F.col("date_type") == DAY
    day_share = F.try_divide(F.count_if(is_day), F.count("date")).alias("day_share")
    paired_layers = layer_pairs.select(
        F.explode(F.array("layer_a", "layer_b")).alias("layer")
    )
    count_dfs = [
        _count_total_and_shared(
            explode_endpoints(weighted_edges, "layer"),
            ["node"],
            "actors",
            "multi_layer_actors",
        ),
        _count_total_and_shared(weighted_edges, PAIR_KEYS, "pairs", "shared_pairs"),
        paired_layers.groupBy("layer").agg(F.count("*").alias("linked_layers")),
        _count_total_and_shared(
            edges.filter(is_day), GROUP, "groups", "duplicate_groups"
        ).drop("groups"),
    ]
    metric_dfs = [edges.groupBy("layer").agg(day_share), *count_dfs]
    profile = reduce(
        lambda acc, df: lookup(acc, df, ["layer"], "left"), metric_dfs, shares
    )
    return profile.fillna(0, [name for df in count_dfs for name in df.columns[1:]])
