"""Triangle counts for correspondents, including triangles that appear in no single archive.

Links are oriented from the lower-degree endpoint to the higher-degree one, and each triangle is
found at its lowest-ranked vertex. This bounds every out-degree by sqrt(2 * n_links) and avoids
enumerating all pairs of a hub's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import count_unordered_pairs, zero_if_null
from letterweave.graph.links import build_network, degrees, join_endpoint_values
from letterweave.operators.shuffles import salted_lookup, skew_join


def triangle_closure_gain(edges: DataFrame) -> DataFrame:
    """Return per-node degree, total and merged-only triangle counts, and clustering coefficient."""
    network = build_network(edges, with_layers=True)
    scratch = network.scratch
    degree = scratch.save(degrees(network.links))
    sort_keys = [F.array(f"{end}_degree", end) for end in ("src", "dst")]
    lower = F.least(*sort_keys)
    higher = F.greatest(*sort_keys)
    arcs = scratch.save(
        join_endpoint_values(network.links, degree, "src", "dst")
        .select(lower[1], higher[1], higher, "layers")
        .toDF("corner", "end", "rank", "layers")
    )
    arcs_a, arcs_b = (
        arcs.rows.toDF("corner", end, f"{end}_rank", f"{end}_layers") for end in "ab"
    )
    wedges = (
        skew_join(arcs_a, arcs_b, ["corner"])
        .filter(F.col("a_rank") < F.col("b_rank"))
        .select(
            "corner",
            "a",
            "b",
            F.array_intersect("a_layers", "b_layers").alias("common"),
        )
    )
    closing_arcs = arcs.reshaped(arcs.rows.drop("rank").toDF("a", "b", "layers"))
    is_merged_only = ~F.arrays_overlap("common", "layers")
    triangle_counts = (
        salted_lookup(wedges, closing_arcs, ["a", "b"], spread=["corner"])
        .withColumn("id", F.explode(F.array("corner", "a", "b")))
        .groupBy("id")
        .agg(F.count("*").alias("n"), F.count_if(is_merged_only).alias("new"))
    )
    return scratch.finish(
        network.vertices.join(degree.rows, "id", "left")
        .join(triangle_counts, "id", "left")
        .select(
            "node",
            zero_if_null("degree").alias("neighbours"),
            zero_if_null("n").alias("triangles"),
            zero_if_null("new").alias("merged_only_triangles"),
            zero_if_null(
                F.try_divide("n", count_unordered_pairs(F.col("degree")))
            ).alias("clustering"),
        )
    )
