"""Connected components of the network, computed in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.graph.contraction import assign_final_labels, name_groups, relabel
from letterweave.graph.links import Network, to_bidirectional_arcs, build_network
from letterweave.operators.layers import LAYER
from letterweave.operators.shuffles import lookup, salted_lookup
from letterweave.sources.scratch import (
    Saved,
    ScratchDir,
    materialize,
    materialize_with_stats,
)


def _moves(pointers: Saved) -> DataFrame:
    """Label each vertex with the smaller of the ids reached after three and four pointer hops.

    Every pointer chain ends in a two-vertex cycle, almost always within three hops, so a whole
    tree gets the same label. Paths are extended at their start, which bounds the number of rows
    per join key by the vertex degree.
    """
    paths = pointers.rows.select("id", "degree", "id", "ahead")
    for _ in range(3):
        suffixes = pointers.reshaped(
            paths.toDF("ahead", "followers", "last_but_one", "last")
        )
        extended = salted_lookup(
            pointers.rows, suffixes, ["ahead"], "followers", spread=["id"]
        )
        paths = extended.select("id", "degree", "last_but_one", "last")
    return paths.select("id", "degree", F.least("last_but_one", "last").alias("label"))


def component_labels(
    vertices: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the vertices (id, ...) with a ``label`` that identifies their connected component.

    In each iteration, every vertex points to its first neighbour in a new pseudo-random order and
    the resulting trees are contracted. The graph shrinks by a constant factor regardless of its
    diameter. The returned DataFrame depends on tables in ``scratch``.
    """
    not_self_loop = F.col("src") != F.col("dst")
    links = links.select("src", "dst").filter(not_self_loop)
    mappings = []
    stale_tables = []
    while True:
        parent = F.min_by("dst", F.xxhash64(F.lit(len(mappings)), "dst")).alias("ahead")
        arcs_by_vertex = to_bidirectional_arcs(links).groupBy(F.col("src").alias("id"))
        pointers = scratch.save(
            arcs_by_vertex.agg(parent, F.count("*").alias("degree"))
        )
        mappings.append(scratch.save(_moves(pointers)))
        contracted = scratch.save(
            relabel(links, mappings[-1]).filter(not_self_loop).distinct()
        )
        scratch.discard(pointers, *stale_tables)
        if not contracted.count:
            return assign_final_labels(vertices, mappings)
        links = contracted.rows
        stale_tables = [contracted]


def label_components(network: Network) -> DataFrame:
    """Return the vertices with their component ``label`` and delete the network's tables."""
    scratch = network.scratch
    return scratch.finish(component_labels(network.vertices, network.links, scratch))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, identified by its minimum node, and the component size."""
    labelled = label_components(build_network(edges))
    return name_groups(labelled, "component").select(
        "node", "component", "component_size"
    )


def connectivity_gain(edges: DataFrame) -> DataFrame:
    """Compare each layer's components with the combined-network components containing its nodes."""
    combined_label = F.max(F.when(F.col("scope").isNull(), F.col("label")))
    layer_components = (
        label_components(build_network(edges, per_layer=True))
        .withColumn("merged", combined_label.over(Window.partitionBy("node")))
        .filter(F.col("scope").isNotNull())
        .groupBy("scope", "merged", "label")
        .count()
    )
    merged_components = layer_components.groupBy("scope", "merged").agg(
        F.sum("count").alias("nodes"),
        F.count("*").alias("pieces"),
        F.max("count").alias("largest"),
    )
    return merged_components.groupBy(F.col("scope").alias(LAYER)).agg(
        F.sum("nodes").alias("nodes"),
        F.sum("pieces").alias("components"),
        F.max("largest").alias("largest"),
        F.count("*").alias("merged_components"),
        F.max("nodes").alias("merged_largest"),
    )


def same_as_clusters(nodes: DataFrame) -> DataFrame:
    """Cluster persons in a cleaned node table that are transitively connected by shared ``links``.

    Persons with no match are omitted. Those sharing a link are connected to its minimum person id
    instead of pairwise, so a widely shared link adds only one edge per person.
    """
    person_links = nodes.select(
        F.col("person").alias("source"), F.explode("links").alias("link")
    )
    shared_links = (
        person_links.filter(F.col("link") != "")
        .groupBy("link")
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .filter(F.col("target") != F.col("last"))
    )
    edges = lookup(person_links, shared_links, ["link"]).filter(
        F.col("source") != F.col("target")
    )
    clusters = connected_components(materialize(edges.select("source", "target")))
    return clusters.toDF("person", "cluster_id", "cluster_size")


def merge_same_actors(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each edge endpoint that matches a clustered ``person`` with its ``cluster_id``."""
    aliases = clusters.filter(F.col("person") != F.col("cluster_id"))
    replacements = materialize_with_stats(aliases.select("person", "cluster_id"))
    merged = edges
    for endpoint in ("source", "target"):
        merged = merged.join(replacements.toDF(endpoint, "_merged"), endpoint, "left")
        merged = merged.withColumn(endpoint, F.coalesce("_merged", endpoint)).drop(
            "_merged"
        )
    return merged.select(*edges.columns)
