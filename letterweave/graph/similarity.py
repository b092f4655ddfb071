"""Find actors with similar sets of correspondents using an exact set-similarity join.

Uses prefix filtering: two similar actors must share one of their lowest-degree correspondents, so
only those are used as join keys. This avoids comparing actors just because they share a hub. See
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.graph.links import (
    to_bidirectional_arcs,
    build_network,
    degrees,
    join_endpoint_values,
)
from letterweave.operators.shuffles import skew_join

MIN_NEIGHBOURS = 5
MIN_SIMILARITY = 0.6
# Above this degree, a vertex joins on all its neighbours to avoid sorting them in a single task.
MAX_SORTED_NEIGHBOURS = 500_000


def _meets_threshold(count: Column, share: Fraction, total: Column) -> Column:
    """Check whether ``count >= share * total`` using exact integer arithmetic."""
    return count * share.denominator >= total * share.numerator


def _prefix_filter_arcs(arcs: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep arcs whose ``dst`` may be the rarest neighbour ``src`` shares with a similar vertex.

    ``room`` is an upper bound on the overlap if ``dst`` is the lowest-degree shared neighbour.
    """
    salt = F.when(F.col("src_degree") > MAX_SORTED_NEIGHBOURS, F.col("dst"))
    rank = F.row_number().over(
        Window.partitionBy("src", salt).orderBy("dst_degree", "dst")
    )
    return (
        arcs.withColumn("room", F.col("src_degree") - rank + 1)
        .filter(
            _meets_threshold(F.col("room"), threshold, F.col("src_degree"))
            & (F.col("dst_degree") > 1)
        )
        .select("dst", "src", "src_degree", "room")
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that may meet the threshold, where ``a`` has at most the degree of ``b``."""
    overlap_ratio = threshold / (1 + threshold)
    smaller = prefixes.toDF("dst", "a", "a_degree", "a_room")
    smaller = smaller.filter(
        _meets_threshold(F.col("a_room"), overlap_ratio, 2 * F.col("a_degree"))
    )
    return (
        skew_join(smaller, prefixes.toDF("dst", "b", "b_degree", "b_room"), ["dst"])
        .filter(F.array("a_degree", "a") < F.array("b_degree", "b"))
        .withColumn("degrees", F.col("a_degree") + F.col("b_degree"))
        .filter(
            _meets_threshold(
                F.least("a_room", "b_room"), overlap_ratio, F.col("degrees")
            )
        )
        .select("a", "b", "degrees")
        .distinct()
    )


def similar_actor_pairs(
    edges: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Return node pairs whose neighbour sets have a Jaccard ``similarity >= min_similarity``."""
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    network = build_network(edges)
    scratch = network.scratch
    degree = scratch.save(degrees(network.links))
    arcs = to_bidirectional_arcs(network.links)
    eligible = join_endpoint_values(arcs, degree, "src").filter(
        F.col("src_degree") >= min_neighbours
    )
    prefixes = scratch.save(
        _prefix_filter_arcs(join_endpoint_values(eligible, degree, "dst"), threshold)
    )

    union_size = F.col("degrees") - F.col("shared")
    similar_pairs = (
        skew_join(
            _generate_candidate_pairs(prefixes.rows, threshold),
            arcs.toDF("a", "neighbour"),
            ["a"],
        )
        .join(arcs.toDF("b", "neighbour"), ["b", "neighbour"])
        .groupBy("a", "b", "degrees")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold(F.col("shared"), threshold, union_size))
    )
    node_lookup = scratch.save(network.vertices.select("id", "node"))
    node_pairs = join_endpoint_values(similar_pairs, node_lookup, "a", "b").select(
        F.least("a_node", "b_node").alias("node_a"),
        F.greatest("a_node", "b_node").alias("node_b"),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )
    return scratch.finish(node_pairs)
