"""Custom reports on user-selected actors, layers and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.conventions import DEFAULT_CONVENTIONS, Conventions
from letterweave.operators import (
    cleaning,
    completeness,
    duplicates,
    growth,
    layer_profile,
    network,
)
from letterweave.operators.layers import LAYER
from letterweave.sources.tables import new_version, write_concurrently, write_parquet


def _summarize_members(
    members: DataFrame, degrees: DataFrame, growth_steps: DataFrame
) -> DataFrame:
    """Return one row per member and role, summarizing its first and last cumulative growth step."""
    growth_summary = growth_steps.groupBy("list_name", "person", "type").agg(
        F.max("source_rank").alias("source_rank"),
        F.max("num_correspondences").alias("num_correspondences"),
        F.min_by(LAYER, "source_rank").alias("primary_layer"),
        F.max("prop").alias("prop"),
    )
    roles = F.stack(
        F.lit(2),
        F.lit(network.SENDER),
        "weighted_out",
        F.lit(network.RECEIVER),
        "weighted_in",
    )
    return (
        members.join(degrees.withColumnRenamed("node", "person"), "person", "left")
        .select("list_name", "person", "degree", roles.alias("type", "n_rows"))
        .join(growth_summary, ["list_name", "person", "type"], "left")
        .fillna(0, ["degree", "n_rows", "source_rank", "num_correspondences"])
    )


def actor_list_report(
    edges: DataFrame,
    actor_lists: DataFrame,
    output: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Save degree and growth metrics per ``list_name`` and ``person``, and return ``members``.

    Degrees and neighbours reflect the full raw snapshot. They depend only on edges with a listed
    endpoint, so the input is filtered to those edges before any aggregation.
    """
    spark = edges.sparkSession
    members = actor_lists.select("list_name", "person").distinct()
    cohort = growth.Cohort(members=members.select(F.col("person").alias("node")))
    incident_edges = network.filter_incident_edges(
        edges.select("source", "target", LAYER), cohort.members
    )
    links = network.multilayer_edges(
        cleaning.merge_aliases(incident_edges, conventions=conventions)
    )
    with new_version(spark, output) as folder:
        links = write_parquet(links, f"{folder}/multilayer_edges")
        growth_steps = growth.cumulative_growth(links, cohort).withColumnRenamed(
            "actor", "person"
        )
        growth_steps = write_parquet(
            members.join(growth_steps, "person"), f"{folder}/cumulative_growth"
        )
        summary = _summarize_members(members, network.node_degrees(links), growth_steps)
        summary = write_parquet(summary, f"{folder}/members")
        connected_members = summary.filter(
            (F.col("type") == network.SENDER) & (F.col("degree") > 0)
        )
        active_roles = summary.filter(F.col("source_rank") > 0)
        builders = {
            "degree_distribution": lambda: connected_members.groupBy(
                "list_name", "degree"
            ).agg(F.count("*").alias("nodes")),
            "actors_by_layer_count": lambda: growth.count_by_rank(
                active_roles, ["list_name"]
            ),
            "growth_quantiles": lambda: growth.growth_quantiles(
                active_roles, ["list_name"]
            ),
        }
        write_concurrently(spark, builders, folder)
    return summary


@dataclass(frozen=True)
class Diagnosis:
    """Configuration of the metrics computed by ``custom_layer_report``.

    ``layer`` can be any edge column. If ``node_fields`` is empty, all stored columns are measured.
    ``filters`` are the values that the nodes of a degree cohort must have. ``aggregates`` are SQL
    expressions over a duplicate group's rows, such as ``"min(evt) AS first_evt"``.
    """

    layer: str = LAYER
    edge_fields: Sequence[str] = completeness.EDGE_FIELDS
    node_fields: Sequence[str] = ()
    thresholds: Sequence[int] = completeness.DEGREE_THRESHOLDS
    filters: Mapping[str, object] = field(default_factory=dict)
    aggregates: Sequence[str] = ()


def custom_layer_report(
    edges: DataFrame,
    nodes: DataFrame,
    output: str,
    config: Diagnosis,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Clean raw edges and nodes, save the configured report, and return one row per layer."""
    spark = edges.sparkSession
    merged_edges = cleaning.merge_aliases(edges, conventions=conventions)
    cleaned_edges = cleaning.normalize_dates(
        cleaning.null_sentinels(merged_edges, conventions.sentinels)
    )
    cleaned_edges = cleaned_edges.withColumn("layer", F.col(config.layer))
    with new_version(spark, output) as folder:
        edges = write_parquet(cleaned_edges, f"{folder}/edges")
        aggregated_edges = network.multilayer_edges(edges, "layer")
        links = write_parquet(aggregated_edges, f"{folder}/multilayer_edges")
        builders = {
            "edge_completeness": lambda: completeness.field_completeness(
                edges, config.edge_fields, "layer"
            ),
            "date_precision_profile": lambda: completeness.date_precision_profile(
                edges, "layer"
            ),
            "linked_layers": lambda: layer_profile.linked_layers(links),
            "duplicate_groups": lambda: duplicates.duplicate_candidates(
                edges, layer="layer", aggregates=config.aggregates
            ),
            "node_completeness": lambda: completeness.node_completeness_by_degree(
                cleaning.clean_nodes(nodes, conventions),
                config.node_fields or nodes.columns,
                config.thresholds,
                config.filters,
            ),
        }
        tables = write_concurrently(spark, builders, folder)
        edge_completeness = tables["edge_completeness"]
        linked_layers = tables["linked_layers"]
        profile = layer_profile.layer_profile(
            edges, edge_completeness, links, linked_layers
        )
        return write_parquet(profile, f"{folder}/layers")
