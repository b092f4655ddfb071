"""Vertex contraction, which shrinks a graph on each iteration.

A label mapping maps each ``id`` to the ``label`` of the vertex it is merged into. Unmapped vertices
keep their id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.graph.links import to_undirected, join_endpoint_values
from letterweave.operators.shuffles import salted_lookup
from letterweave.sources.scratch import Saved, ScratchDir


def relabel(links: DataFrame, mapping: Saved) -> DataFrame:
    """Return undirected links between contracted vertices, keeping duplicates and self-loops."""
    endpoints = {end: F.coalesce(f"{end}_label", end) for end in ("src", "dst")}
    relabelled = join_endpoint_values(links, mapping, *endpoints).withColumns(endpoints)
    return to_undirected(relabelled).select(*links.columns)


def _compose_moves(earlier: Saved, later: Saved) -> Saved:
    next_labels = later.reshaped(later.rows.select("id", "label").toDF("label", "next"))
    joined = salted_lookup(
        earlier.rows, next_labels, ["label"], spread=["id"], how="left"
    )
    return earlier.reshaped(
        joined.select("id", F.coalesce("next", "label").alias("label"))
    )


def assign_final_labels(vertices: DataFrame, mappings: Sequence[Saved]) -> DataFrame:
    """Add each vertex's final ``label`` after applying all label mappings in order.

    Each mapping must include every vertex that a later one relabels. Mappings are composed starting
    from the last (smallest), so the full vertex table is joined only once.
    """
    if not mappings:
        return vertices.withColumn("label", F.col("id"))
    composed = mappings[-1]
    for earlier in reversed(mappings[:-1]):
        composed = _compose_moves(earlier, composed)
    labelled = vertices.join(composed.for_join().select("id", "label"), "id", "left")
    return labelled.withColumn("label", F.coalesce("label", "id"))


def name_groups(
    labelled: DataFrame, name: str, details: DataFrame | None = None
) -> DataFrame:
    """Add each vertex's group id (the minimum node) as ``name`` and group size as ``<name>_size``.

    ``details`` provides extra columns to join, with one row per ``label``. Very large groups are
    salted to avoid join skew.
    """
    groups = labelled.groupBy("label").agg(
        F.min("node").alias(name), F.count("*").alias(f"{name}_size")
    )
    if details is not None:
        groups = groups.join(details, "label")
    saved_groups = ScratchDir(labelled.sparkSession, "groups").save(groups)
    return salted_lookup(
        labelled, saved_groups, ["label"], f"{name}_size", spread=["id"]
    )
