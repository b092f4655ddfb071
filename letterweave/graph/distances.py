"""Hop distances from lists of actors, computed by multi-source breadth-first search (BFS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.graph.adjacency import adjacency_of
from letterweave.graph.links import to_bidirectional_arcs, build_network


def hop_distances(edges: DataFrame, actor_lists: DataFrame) -> DataFrame:
    """Return the minimum hops from each list to each reachable node, across layers and within one.

    All lists and layers are searched together. In an undirected graph, a step can only revisit
    vertices in the last two BFS levels, so its cost does not grow with the visited set.
    """
    network = build_network(edges, per_layer=True)
    scratch = network.scratch
    members = actor_lists.select("list_name", F.col("person").alias("node")).distinct()
    sources = members.join(network.vertices, "node").select("list_name", "id")
    levels = [scratch.save(sources.withColumn("hops", F.lit(0)))]
    with adjacency_of(
        to_bidirectional_arcs(network.links), 2 * network.n_links
    ) as adjacency:
        while levels[-1].count:
            candidates = adjacency.send(levels[-1].rows).select(
                "list_name", "dst", F.col("hops") + 1, F.lit(True)
            )
            frontier = (
                scratch.union(levels[-2:])
                .withColumn("is_new", F.lit(False))
                .union(candidates)
                .groupBy("list_name", "id")
                .agg(F.min("hops").alias("hops"), F.bool_and("is_new").alias("is_new"))
                .filter("is_new")
            )
            levels.append(scratch.save(frontier.drop("is_new")))

    single_layer_hops = F.when(F.col("scope").isNotNull(), F.col("hops"))
    return scratch.finish(
        scratch.union(levels)
        .join(network.vertices, "id")
        .groupBy("list_name", "node")
        .agg(
            F.min("hops").alias("hops"),
            F.min(single_layer_hops).alias("single_layer_hops"),
        )
    )
