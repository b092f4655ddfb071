"""K-core decomposition, computed as the fixed point of each vertex's h-index over its neighbours.

See Lü, Zhou, Zhang and Stanley, "The H-index of a network node and its relation to degree and
coreness" (2016).

Joins use sort-merge hints because Spark would otherwise broadcast the estimates on every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.values import zero_if_null
from letterweave.graph.adjacency import Adjacency, adjacency_of
from letterweave.graph.links import to_bidirectional_arcs, build_network, degrees
from letterweave.sources.scratch import Saved

# Above this fraction of changed vertices, a full recompute is cheaper than finding affected ones.
FULL_SWEEP_SHARE = 0.001
# Up to this fraction of vertices, updates go to a patch table instead of rewriting the base table.
PATCH_SHARE = 0.1


def _h_index(messages: DataFrame) -> DataFrame:
    """Return, per ``id``, the largest h with at least h neighbour ``core`` estimates >= h.

    The window runs over distinct estimates, so each partition has fewer than 2 * sqrt(n_links)
    rows regardless of vertex degree.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("core"))
    )
    return (
        messages.groupBy("id", "core")
        .count()
        .withColumn("supported", F.least("core", cumulative_count))
        .groupBy("id")
        .agg(F.max("supported").alias("revised"))
    )


def _all_neighbour_estimates(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    return adjacency.send(state, dense=True).select(F.col("dst").alias("id"), "core")


def _affected_neighbour_estimates(
    adjacency: Adjacency, state: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return neighbour estimates for vertices where a neighbour's just dropped below their own."""
    estimates = state.select("id", "core").toDF("dst", "dst_core").hint("merge")
    affected = (
        adjacency.send(updates, dense=True)
        .join(estimates, "dst")
        .filter(
            (F.col("core") < F.col("dst_core")) & (F.col("dst_core") <= F.col("before"))
        )
        .select(F.col("dst").alias("id"))
        .distinct()
    )
    messages = adjacency.send(affected, dense=True).join(estimates, "dst")
    return messages.withColumnRenamed("dst_core", "core")


def _apply_patch(base: Saved, patch: Saved | None) -> DataFrame:
    """Return the current estimates. Only patched rows can have decreased in the last iteration."""
    if patch is None:
        return base.rows.withColumn("is_patched", F.lit(False))
    updates = patch.rows.select("id", F.col("core").alias("newer")).hint("merge")
    merged_cols = {
        "core": F.coalesce("newer", "core"),
        "is_patched": F.col("newer").isNotNull(),
    }
    return (
        base.rows.join(updates, "id", "left")
        .withColumns(merged_cols)
        .drop("newer", "before")
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each node's degree (``neighbours``) and ``core`` number in the combined network."""
    network = build_network(edges)
    scratch = network.scratch
    n_changed = network.n_vertices
    base = scratch.save(degrees(network.links).withColumn("core", F.col("degree")))
    patch = None
    decreased = F.col("core") < F.col("before")
    with adjacency_of(
        to_bidirectional_arcs(network.links), 2 * network.n_links
    ) as adjacency:
        while n_changed:
            state, stale_tables = _apply_patch(base, patch), [patch] if patch else []
            if n_changed > FULL_SWEEP_SHARE * network.n_vertices:
                messages = _all_neighbour_estimates(adjacency, state)
            else:
                messages = _affected_neighbour_estimates(
                    adjacency, state, (patch or base).rows.filter(decreased)
                )
            next_state = (
                state.join(_h_index(messages).hint("merge"), "id", "left")
                .withColumns(
                    {"before": F.col("core"), "core": F.coalesce("revised", "core")}
                )
                .drop("revised")
            )
            if (
                n_changed + (patch.count if patch else 0)
                > PATCH_SHARE * network.n_vertices
            ):
                stale_tables.append(base)
                base, patch = (
                    scratch.save(next_state, changed=F.count_if(decreased)),
                    None,
                )
            else:
                patch_rows = next_state.filter(decreased | F.col("is_patched"))
                patch = scratch.save(patch_rows, changed=F.count_if(decreased))
            scratch.discard(*stale_tables)
            n_changed = (patch or base).metrics["changed"]
    cores = network.vertices.join(
        _apply_patch(base, patch).hint("merge"), "id", "left"
    ).select(
        "node",
        zero_if_null("degree").alias("neighbours"),
        zero_if_null("core").alias("core"),
    )
    return scratch.finish(cores)
