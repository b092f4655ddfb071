"""Two-hop neighbourhood sizes, estimated with HyperLogLog sketches to avoid enumerating members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import zero_if_null
from letterweave.graph.adjacency import adjacency_of
from letterweave.graph.links import to_bidirectional_arcs, build_network

# 2**11 registers use at most 2 kB with a standard error of 2.3%; small counts are nearly exact.
PRECISION = 11


def approx_two_hop_growth(edges: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Return each node's degree and estimated two-hop reach, overall and in its best layer."""
    network = build_network(edges, per_layer=True)
    scratch = network.scratch
    arcs = to_bidirectional_arcs(network.links)
    sketches = (
        arcs.select(
            F.col("src").alias("id"), F.explode(F.array("src", "dst")).alias("member")
        )
        .groupBy("id")
        .agg(F.hll_sketch_agg("member", precision).alias("circle"))
    )
    # The union of the neighbours' sketches covers two hops; subtract 1 for the vertex itself.
    estimate = F.hll_sketch_estimate(F.hll_union_agg("circle")) - 1
    with adjacency_of(arcs, 2 * network.n_links) as adjacency:
        reach_counts = scratch.save(
            adjacency.send(sketches, dense=True)
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.count("*").alias("degree"),
                F.greatest(estimate, F.count("*")).alias("reach"),
            )
        )
    is_combined = F.col("scope").isNull()
    metrics = {
        "neighbours": F.when(is_combined, F.col("degree")),
        "reach": F.when(is_combined, F.col("reach")),
        "single_layer_reach": F.when(~is_combined, F.col("reach")),
    }
    return scratch.finish(
        network.vertices.join(reach_counts.rows, "id", "left")
        .groupBy("node")
        .agg(
            *(zero_if_null(F.max(value)).alias(name) for name, value in metrics.items())
        )
        .withColumn("single_layer_reach", F.least("reach", "single_layer_reach"))
    )
