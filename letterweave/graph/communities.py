"""Community detection in correspondence networks by greedy modularity maximisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import sorted_set
from letterweave.graph.contraction import assign_final_labels, name_groups
from letterweave.graph.links import (
    Network,
    to_bidirectional_arcs,
    build_network,
    to_undirected,
    join_endpoint_values,
)
from letterweave.operators.layers import LAYER
from letterweave.operators.network import explode_endpoints
from letterweave.sources.scratch import Saved, ScratchDir


def _select_merge_targets(
    links: DataFrame, volumes: Saved, total_weight: int
) -> DataFrame:
    """For each community ``src``, select the neighbour ``dst`` with the highest modularity gain."""
    expected_weight = (
        F.col("src_volume").cast("double") * F.col("dst_volume") / (2 * total_weight)
    )
    src_is_larger = F.col("src_volume") > F.col("dst_volume")
    larger_id = F.when(src_is_larger, F.col("src")).otherwise(F.col("dst"))
    candidates = (
        join_endpoint_values(links, volumes, "src", "dst")
        .withColumns({"gain": F.col("weight") - expected_weight, "heavier": larger_id})
        .withColumn("lot", F.xxhash64("src", "dst"))
        .filter(F.col("gain") > 0)
    )
    return (
        to_bidirectional_arcs(candidates, "gain", "lot", "heavier")
        .groupBy("src")
        .agg(F.max(F.struct("gain", "lot", "dst", "heavier")).alias("best"))
        .select("src", "best.dst", "best.heavier", "best.gain")
    )


def _moves(proposals: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return the new ``label`` and the ``volume`` of each community that proposed a merge.

    A community merges into its target unless it is itself a target. When two communities target
    each other, the higher-volume one's proposal is dropped. Merges therefore form stars around a
    fixed centre, which prevents chains of proposals from merging distant communities.
    """
    reverse = proposals.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "heavier"
    )
    valid = proposals.join(
        reverse.filter(F.col("src") == F.col("heavier")), ["src", "dst"], "anti"
    )
    merges = valid.join(
        valid.select(F.col("dst").alias("src")).distinct(), "src", "anti"
    )
    active_volumes = volumes.join(
        proposals.withColumnRenamed("src", "id"), "id", "semi"
    )
    return active_volumes.join(
        merges.withColumnRenamed("src", "id"), "id", "left"
    ).select("id", F.coalesce("dst", "id").alias("label"), "volume")


def _contract(links: DataFrame, labels: Saved) -> DataFrame:
    """Sum link weights between merged communities, dropping communities absent from ``labels``."""
    labelled = join_endpoint_values(links, labels, "src", "dst").select(
        "src_label", "dst_label", "weight"
    )
    cross_links = labelled.toDF("src", "dst", "weight").filter(
        F.col("src") != F.col("dst")
    )
    return (
        to_undirected(cross_links)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def label_communities(network: Network) -> DataFrame:
    """Assign a community ``label`` to each vertex. The network cannot be reused afterwards.

    Starting from singletons, all communities select a merge target in parallel and the graph is
    contracted, until no merge increases modularity. Gains are additive, so a community with no
    positive gain for any neighbour has none for any union of them either; it has converged and is
    removed from the graph.
    """
    scratch = ScratchDir(network.links.sparkSession, "communities")
    links = network.links
    members = to_bidirectional_arcs(links, "weight").toDF("label", "id", "volume")
    label_mappings = []
    while network.n_links:
        totals = members.groupBy(F.col("label").alias("id")).agg(
            F.sum("volume").alias("volume")
        )
        volumes = scratch.save(totals)
        proposals = scratch.save(
            _select_merge_targets(links, volumes, network.total_weight)
        )
        if not proposals.count:
            break
        label_mappings.append(scratch.save(_moves(proposals.rows, volumes.rows)))
        contracted = scratch.save(_contract(links, label_mappings[-1]))
        scratch.keep_only(contracted, *label_mappings)
        links = contracted.rows
        members = label_mappings[-1].rows
    labelled = scratch.finish(assign_final_labels(network.vertices, label_mappings))
    network.scratch.keep_only()
    return labelled


def correspondence_communities(edges: DataFrame) -> DataFrame:
    """Return each node's ``community``, named after its first node, and the archives it spans.

    ``layers`` lists the archives with letters of the community's members. ``main_layer`` is the one
    with the most letters, and ``main_layer_share`` is its fraction of the total.
    """
    members = label_communities(build_network(edges))
    layer_counts = (
        explode_endpoints(edges, LAYER)
        .groupBy("node", LAYER)
        .count()
        .join(members, "node")
        .groupBy("label", LAYER)
        .agg(F.sum("count").alias("rows"))
    )
    layer_stats = layer_counts.groupBy("label").agg(
        sorted_set(LAYER).alias("layers"),
        F.count("*").alias("n_layers"),
        F.min_by(LAYER, F.struct(-F.col("rows"), LAYER)).alias("main_layer"),
        (F.max("rows") / F.sum("rows")).alias("main_layer_share"),
    )
    return name_groups(members, "community", layer_stats).select(
        "node", "community", "community_size", *layer_stats.columns[1:]
    )
