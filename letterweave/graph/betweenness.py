"""Approximate betweenness centrality from shortest paths between randomly sampled actor pairs.

The sample size determines the precision and is independent of the network size. See Borassi
and Natale, "KADABRA is an adaptive algorithm for betweenness via random approximation" (2016).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.values import zero_if_null
from letterweave.graph import hub_routes
from letterweave.graph.adjacency import Adjacency, adjacency_of
from letterweave.graph.links import (
    Network,
    to_bidirectional_arcs,
    build_network,
    degrees,
    join_endpoint_values,
)
from letterweave.operators.network import node_profiles
from letterweave.operators.ranking import number_rows
from letterweave.sources.scratch import ScratchDir

# The error tolerance for a true value b is ABSOLUTE_ERROR + RELATIVE_ERROR * b. With PAIRS samples,
# that is at least STANDARD_ERRORS times the standard error sqrt(b * (1 - b) / PAIRS), for every b.
ABSOLUTE_ERROR = 0.02
RELATIVE_ERROR = 0.1
STANDARD_ERRORS = 6
PAIRS = math.ceil(
    STANDARD_ERRORS**2 / (4 * ABSOLUTE_ERROR * (ABSOLUTE_ERROR + RELATIVE_ERROR))
)
MIN_HUB_DEGREE = 64
MAX_HUBS = 256
# The costlier of a pair's two frontiers is expanded only if it has at most this many outgoing arcs.
CHEAP_STEP = 32


def _weighted_sampling_key(weight: Column, *hash_cols: str) -> Column:
    """Return a deterministic key whose minimum samples rows in proportion to ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*hash_cols), 12) + 0.5) / 2.0**52
    return -F.log(uniform) / weight


def _sample_vertex_pairs(network: Network, pairs: int) -> DataFrame:
    """Sample two distinct vertices (``side`` 0 and 1) per ``pair`` from the whole network."""
    n_vertices = network.n_vertices
    numbered = number_rows(network.vertices.select("id"), "id")
    vertex_index = numbered.select("id", (F.col("position") - 1).alias("seat"))
    first = F.pmod(F.xxhash64("pair", F.lit(0)), F.lit(n_vertices))
    second = (
        first + 1 + F.pmod(F.xxhash64("pair", F.lit(1)), F.lit(n_vertices - 1))
    ) % n_vertices
    pair_ids = vertex_index.sparkSession.range(pairs).toDF("pair")
    return (
        pair_ids.select(
            "pair", F.posexplode(F.array(first, second)).alias("side", "seat")
        )
        .join(vertex_index, "seat")
        .drop("seat")
    )


def _select_hubs(network: Network, degree: DataFrame, pairs: int) -> DataFrame:
    """Select the vertices for which one full-graph search is cheaper than per-pair searches.

    About ``pairs * degree / vertices`` searches start adjacent to a vertex, and each would
    enumerate all its neighbours. The choice of hubs does not affect the expected result.
    """
    break_even = math.sqrt(2 * network.n_links * network.n_vertices / pairs)
    candidates = degree.filter(F.col("degree") >= max(break_even, MIN_HUB_DEGREE))
    return candidates.orderBy(F.desc("degree"), "id").limit(MAX_HUBS).select("id")


def _expand_frontiers(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Run one bidirectional BFS step for each pair whose frontiers are non-empty and have not met.

    ``state`` holds the last two levels of each search (``age`` 0 and 1). Each row has the number of
    shortest ``paths`` from the start vertex to ``id``, and one randomly sampled path as ``route``.
    Searches skip hubs and leaves, and stop at ``limit``, the pair's distance through a hub.
    """
    frontier = F.col("age") == 0
    costs = [
        F.sum(F.when(frontier & (F.col("side") == side), F.col("degree")))
        for side in (0, 1)
    ]
    depths = [F.max(F.when(F.col("side") == side, F.col("depth"))) for side in (0, 1)]
    limit_reached = depths[0] + depths[1] >= F.max("limit")
    active_pairs = (
        state.groupBy("pair")
        .agg(
            F.array(*costs).alias("costs"),
            (F.bool_or("met") | limit_reached).alias("done"),
        )
        .filter(~F.col("done") & (F.col("costs")[0] > 0) & (F.col("costs")[1] > 0))
    )
    can_expand = F.col("costs")[F.col("side")] <= F.greatest(
        F.array_min("costs"), F.lit(CHEAP_STEP)
    )
    # At most one row per sampled pair is broadcast.
    active = state.join(F.broadcast(active_pairs), "pair")
    columns = (
        "pair",
        "limit",
        "side",
        "id",
        "depth",
        "degree",
        "paths",
        "route",
        "age",
        "draw",
    )
    visited = active.withColumns(
        {"age": F.col("age") + can_expand.cast("int"), "draw": F.lit(-1.0)}
    )
    out_arcs = adjacency.send(active.filter(frontier & can_expand)).filter(
        F.col("dst_degree") > 1
    )
    candidates = out_arcs.withColumns(
        {
            "draw": _weighted_sampling_key(F.col("paths"), "pair", "side", "id", "dst"),
            "id": F.col("dst"),
            "depth": F.col("depth") + 1,
            "degree": F.col("dst_degree"),
            "route": F.array_append("route", F.col("dst")),
        }
    )
    # Visited vertices keep their state: their negative sampling key sorts before every candidate.
    visited_paths = F.max(F.when(F.col("draw") < 0, F.col("paths")))
    return (
        visited.select(*columns)
        .union(candidates.select(*columns))
        .groupBy("id", "pair", "side", "limit")
        .agg(
            F.coalesce(visited_paths, F.sum("paths")).alias("paths"),
            F.min_by(F.struct("depth", "degree", "route", "age"), "draw").alias(
                "winner"
            ),
        )
        .select("pair", "limit", "side", "id", "paths", "winner.*")
        .filter(F.col("age") <= 1)
        .withColumn("met", F.count("*").over(Window.partitionBy("id", "pair")) == 2)
    )


def _search_avoiding_hubs(
    adjacency: Adjacency, seeds: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Run bidirectional BFS and return the rows where each pair's searches intersect.

    Only these rows are retained from earlier iterations.
    """
    columns = {
        "paths": F.lit(1.0),
        "depth": F.lit(0),
        "route": F.array("id"),
        "age": F.lit(0),
    }
    state = scratch.save(seeds.withColumns({**columns, "met": F.lit(False)}))
    intersections = []
    while state.count:
        previous = state
        state = scratch.save(_expand_frontiers(adjacency, state.rows))
        intersections.append(scratch.save(state.rows.filter("met")))
        scratch.discard(previous)
    return scratch.union(intersections)


def _build_hub_free_routes(intersections: DataFrame) -> DataFrame:
    """Return each pair's path ``length``, ``paths`` count and one path's ``inner`` vertices."""
    half_paths = intersections.groupBy("pair", "id").agg(
        F.sum("depth").alias("length"),
        F.min_by("depth", "side").alias("split"),
        F.product("paths").alias("paths"),
        F.collect_list("route").alias("routes"),
    )
    # Every shortest path crosses a given split exactly once, so only one split is counted.
    row_number = F.row_number().over(
        Window.partitionBy("pair").orderBy("length", "split")
    )
    sampled_routes = F.min_by(
        "routes", _weighted_sampling_key(F.col("paths"), "pair", "id")
    )
    inner_ids = F.array_except(
        F.flatten("routes"), F.transform("routes", lambda route: route[0])
    )
    return (
        half_paths.groupBy("pair", "length", "split")
        .agg(F.sum("paths").alias("paths"), sampled_routes.alias("routes"))
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("pair", "length", "paths", inner_ids.alias("inner"))
    )


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep each pair's minimum-length routes and add their ``share`` of its shortest paths."""
    pair_window = Window.partitionBy("pair")
    return (
        routes.withColumn("distance", F.min("length").over(pair_window))
        .filter(F.col("length") == F.col("distance"))
        .withColumn("share", F.col("paths") / F.sum("paths").over(pair_window))
    )


def broker_betweenness(edges: DataFrame, pairs: int = PAIRS) -> DataFrame:
    """Return each node's layer count and estimated normalised betweenness centrality.

    Paths through hubs are found with one search per hub. Only hub-free paths need a bidirectional
    search per pair, so no per-pair search enumerates a hub's neighbours.
    """
    profiles = node_profiles(edges).select("node", "n_layers")
    network = build_network(edges)
    scratch = network.scratch
    if network.n_links < 2:
        return scratch.finish(profiles.withColumn("betweenness", F.lit(0.0)))

    degree = degrees(network.links)
    hubs = scratch.save(_select_hubs(network, degree, pairs)).for_join()
    non_hubs = scratch.save(degree.join(hubs, "id", "anti"))
    endpoints = scratch.save(_sample_vertex_pairs(network, pairs)).rows
    arcs = join_endpoint_values(to_bidirectional_arcs(network.links), non_hubs, "dst")
    with adjacency_of(arcs, 2 * network.n_links) as adjacency:
        levels = hub_routes.search_from_hubs(adjacency, hubs, scratch)
        hub_paths = scratch.save(
            hub_routes.routes_by_hub(endpoints, scratch.union(levels))
        ).rows
        limits = hub_paths.groupBy("pair").agg(
            F.min("length").cast("bigint").alias("limit")
        )
        seeds = endpoints.join(limits, "pair", "left").fillna(
            network.n_vertices, ["limit"]
        )
        intersections = _search_avoiding_hubs(
            adjacency, seeds.join(non_hubs.rows, "id", "left"), scratch
        )
        routes = hub_paths.unionByName(
            _build_hub_free_routes(intersections), allowMissingColumns=True
        )
        routes = scratch.save(_select_shortest_routes(routes)).rows
        routes_via_hubs = routes.dropna(subset="hub")
        contributions = hub_routes.accumulate_betweenness(
            adjacency, levels, routes_via_hubs, scratch
        )
        contributions = contributions.union(routes.select(F.explode("inner"), "share"))

    endpoint_counts = endpoints.groupBy("id").agg(F.count("*").alias("as_end"))
    betweenness = F.round(F.col("inside") / (pairs - zero_if_null("as_end")), 12)
    scores = (
        contributions.groupBy("id")
        .agg(F.sum("inside").alias("inside"))
        .filter(F.col("inside") > 0)
        .join(endpoint_counts, "id", "left")
        .join(network.vertices, "id")
        .select("node", betweenness.alias("betweenness"))
    )
    return scratch.finish(
        profiles.join(scores, "node", "left").fillna(0.0, ["betweenness"])
    )
