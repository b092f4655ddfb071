"""The correspondence network with integer vertex ids, used as input to the graph algorithms."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.values import total
from letterweave.operators.layers import LAYER
from letterweave.operators.network import explode_endpoints
from letterweave.operators.shuffles import salted_lookup
from letterweave.sources.scratch import Saved, ScratchDir


@dataclass(frozen=True)
class Network:
    """Materialized ``vertices`` (id, scope, node) and ``links`` (src, dst, weight).

    Every non-null endpoint is a vertex, even if isolated. A link's weight is its input row count.
    The tables are stored in ``scratch`` and deleted by ``scratch.finish``.
    """

    vertices: DataFrame
    links: DataFrame
    n_vertices: int
    n_links: int
    total_weight: int
    scratch: ScratchDir


def _assign_vertex_ids(
    edges: DataFrame, scratch: ScratchDir, digest: Callable[..., Column]
) -> tuple[Saved, Callable[[str], Column]]:
    """Save the vertices and return them with a function that maps an endpoint column to ids.

    Ids are hashes, so they are deterministic and edges can be mapped without a join. For n vertices,
    about n**2 / 2**65 collisions are expected; these are rehashed until all ids are unique.
    """
    collisions: list[list[int]] = []

    def vertex_id(endpoint: str) -> Column:
        hashed_id = digest("scope", endpoint)
        for attempt, colliding_ids in enumerate(collisions):
            rehashed_id = digest(F.lit(attempt), "scope", endpoint)
            hashed_id = F.when(hashed_id.isin(colliding_ids), rehashed_id).otherwise(
                hashed_id
            )
        return hashed_id

    nodes = explode_endpoints(edges, "scope").select("scope", "node").distinct()
    has_collision = F.count("*").over(Window.partitionBy("id")) > 1
    while True:
        vertices = scratch.save(
            nodes.withColumn("id", vertex_id("node")).withColumn(
                "collides", has_collision
            ),
            collisions=F.collect_set(F.when(F.col("collides"), F.col("id"))),
        )
        if not vertices.metrics["collisions"]:
            return vertices, vertex_id
        collisions.append(sorted(vertices.metrics["collisions"]))
        scratch.discard(vertices)


def build_network(
    edges: DataFrame,
    directed: bool = False,
    per_layer: bool = False,
    with_layers: bool = False,
    digest: Callable[..., Column] = F.xxhash64,
) -> Network:
    """Build a network from an edge table. Vertices of the combined network have a null ``scope``.

    Undirected links are stored once and exclude self-loops. ``per_layer`` adds a disjoint subgraph
    for each layer, with ``scope`` set to that layer, so one run of an algorithm covers every layer
    and the combined network. ``with_layers`` adds a ``layers`` array to each link.
    """
    scratch = ScratchDir(edges.sparkSession, "network")
    combined_scope = F.lit(None).cast("string")
    scope = F.explode(F.array(combined_scope, LAYER)) if per_layer else combined_scope
    layer_cols = [LAYER] if with_layers else []
    scoped_edges = edges.select("source", "target", scope.alias("scope"), *layer_cols)
    vertices, vertex_id = _assign_vertex_ids(scoped_edges, scratch, digest)

    src = vertex_id("source").alias("src")
    dst = vertex_id("target").alias("dst")
    encoded_edges = scoped_edges.dropna(subset=["source", "target"]).select(
        src, dst, *layer_cols
    )
    layer_aggs = (F.collect_set(name).alias("layers") for name in layer_cols)
    if not directed:
        encoded_edges = to_undirected(encoded_edges).filter(
            F.col("src") != F.col("dst")
        )
    links = scratch.save(
        encoded_edges.groupBy("src", "dst").agg(
            F.count("*").alias("weight"), *layer_aggs
        ),
        weight=total("weight"),
    )
    return Network(
        vertices=vertices.rows.select("id", "scope", "node"),
        links=links.rows,
        n_vertices=vertices.count,
        n_links=links.count,
        total_weight=links.metrics["weight"],
        scratch=scratch,
    )


def to_undirected(links: DataFrame) -> DataFrame:
    """Normalize each link so that ``src`` is the smaller id."""
    return links.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def to_bidirectional_arcs(links: DataFrame, *columns: str) -> DataFrame:
    """Expand each undirected link into two arcs, one per direction."""
    return links.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst"), *columns
    )


def degrees(links: DataFrame) -> DataFrame:
    """Return the ``degree`` of each vertex ``id`` that appears in the undirected links."""
    return (
        to_bidirectional_arcs(links)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("degree"))
    )


def join_endpoint_values(links: DataFrame, attrs: Saved, *endpoints: str) -> DataFrame:
    """Join saved vertex attributes, keyed by ``id``, to each endpoint, prefixed with its name.

    Links of high-degree vertices are salted to avoid join skew.
    """
    columns = attrs.rows.columns
    for end in endpoints:
        prefixed = attrs.rows.toDF(
            *(end if name == "id" else f"{end}_{name}" for name in columns)
        )
        degree_col = f"{end}_degree" if "degree" in columns else None
        links = salted_lookup(
            links, attrs.reshaped(prefixed), [end], degree_col, how="left"
        )
    return links
