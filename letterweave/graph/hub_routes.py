"""Shortest paths through hubs, using one BFS per hub that is reused for all vertex pairs.

Each path is counted at its first hub: the segment up to that hub contains no other hub (a ``clear``
path), and the remainder is any shortest path. The cost is O(hubs * links), regardless of the number
of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import record
from letterweave.graph.adjacency import Adjacency
from letterweave.sources.scratch import Saved, ScratchDir


def search_from_hubs(
    adjacency: Adjacency, hubs: DataFrame, scratch: ScratchDir
) -> list[Saved]:
    """Count shortest ``paths`` and ``clear`` paths from each ``hub`` to each ``id``, by BFS level.

    Arcs into a hub must have a null ``dst_degree``.
    """
    sources = hubs.select(
        F.col("id").alias("hub"), "id", F.lit(1.0), F.lit(1.0), F.lit(0)
    )
    levels = [scratch.save(sources.toDF("hub", "id", "paths", "clear", "depth"))]
    while levels[-1].count:
        hub_free_paths = F.when(F.col("dst_degree").isNull(), 0.0).otherwise(
            F.col("clear")
        )
        frontier = (
            adjacency.send(levels[-1].rows)
            .groupBy("hub", F.col("dst").alias("id"))
            .agg(F.sum("paths").alias("paths"), F.sum(hub_free_paths).alias("clear"))
            .join(scratch.union(levels[-2:]), ["hub", "id"], "anti")
        )
        levels.append(scratch.save(frontier.withColumn("depth", F.lit(len(levels)))))
    return levels


def routes_by_hub(endpoints: DataFrame, hub_paths: DataFrame) -> DataFrame:
    """Return the start-to-goal ``length`` and count of ``paths`` per ``pair`` and first ``hub``."""

    def side_value(side: int, name: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name)))

    return (
        endpoints.join(hub_paths, "id")
        .groupBy("pair", "hub")
        .agg(
            (side_value(0, "depth") + side_value(1, "depth")).alias("length"),
            (side_value(0, "clear") * side_value(1, "paths")).alias("paths"),
            record(id=side_value(0, "id"), depth=side_value(0, "depth")).alias("start"),
            record(id=side_value(1, "id"), depth=side_value(1, "depth")).alias("goal"),
        )
        .filter(F.col("paths") > 0)
    )


def accumulate_betweenness(
    adjacency: Adjacency,
    levels: Sequence[Saved],
    routes: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Distribute each route's ``share`` over its intermediate vertices, as (id, inside) rows.

    Shares propagate from the endpoints back to the hub, splitting in proportion to path counts.
    """
    share, zero = F.col("share"), F.lit(0.0)
    endpoint_flows = F.array(
        record(id="start.id", depth="start.depth", any_flow=zero, clear_flow=share),
        record(id="goal.id", depth="goal.depth", any_flow=share, clear_flow=zero),
    )
    seeds = scratch.save(
        routes.select("hub", F.inline(endpoint_flows)), farthest=F.max("depth")
    )
    level_flows: list[Saved] = []
    for depth in range(seeds.metrics["farthest"] or 0, 1, -1):
        level_seeds = seeds.rows.filter(F.col("depth") == depth).drop("depth")
        flow_per_path = (
            (
                level_seeds.unionByName(level_flows[-1].rows)
                if level_flows
                else level_seeds
            )
            .join(levels[depth].rows, ["hub", "id"])
            .groupBy("hub", "id")
            .agg(
                F.sum(F.col("any_flow") / F.col("paths")).alias("any_flow"),
                F.sum(F.col("clear_flow") / F.greatest("clear", F.lit(1))).alias(
                    "clear_flow"
                ),
            )
        )
        predecessor_flows = (
            adjacency.send(flow_per_path)
            .groupBy("hub", F.col("dst").alias("id"))
            .agg(
                F.sum("any_flow").alias("any_flow"),
                F.sum("clear_flow").alias("clear_flow"),
            )
            .join(levels[depth - 1].rows, ["hub", "id"])
            .select(
                "hub",
                "id",
                (F.col("any_flow") * F.col("paths")).alias("any_flow"),
                (F.col("clear_flow") * F.col("clear")).alias("clear_flow"),
            )
        )
        level_flows.append(scratch.save(predecessor_flows))
    contributions = routes.filter("start.depth > 0 AND goal.depth > 0").select(
        "hub", share
    )
    if level_flows:
        total_flow = F.col("any_flow") + F.col("clear_flow")
        contributions = contributions.union(
            scratch.union(level_flows).select("id", total_flow)
        )
    return contributions.toDF("id", "inside")
