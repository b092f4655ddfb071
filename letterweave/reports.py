"""Multi-step pipelines that read stored inputs and write result tables to an output folder."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.conventions import DEFAULT_CONVENTIONS, Conventions
from letterweave.functions.dates import DAY, YEAR
from letterweave.functions.values import total
from letterweave.operators import (
    cleaning,
    completeness,
    duplicates,
    edge_overlap,
    extraction,
    growth,
    network,
    node_overlap,
    snapshot_audit,
)
from letterweave.operators.layers import LAYER, SHORT_LABEL, layer_order
from letterweave.operators.triples import read_predicate_partitions
from letterweave.sources.readers import Roles, read_edges, read_labels, read_nodes
from letterweave.sources.scratch import temporary_tables
from letterweave.sources.tables import (
    TableBuilders,
    fingerprint,
    is_up_to_date,
    new_version,
    read_table,
    save_table_once,
    save_tables,
    write_concurrently,
)

Tables = Mapping[str, DataFrame]


def save_extract(
    graph: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
    predicates: Collection[str],
    path: str,
    inputs: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Apply ``extract`` to the triples matching ``predicates`` and save the result.

    The dump is read only once. A completed table with the same ``inputs`` fingerprint is reused.
    """
    with temporary_tables():
        return save_table_once(
            graph.sparkSession,
            path,
            lambda: extract(read_predicate_partitions(graph, predicates)),
            inputs,
            rebuild,
        )


def summarize_graph(
    graph: DataFrame,
    labels: DataFrame,
    output: str,
    rebuild: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Save the graph's snapshots as ``<output>/edges`` and ``<output>/nodes``, and summarize them.

    A completed snapshot is reused only if it was built from the same triples and ``rebuild`` is
    not set, so edges and nodes from different graphs are never mixed.
    """
    save = partial(save_extract, graph, inputs=fingerprint(graph), rebuild=rebuild)
    edges = save(
        extraction.all_letters, extraction.LETTER_PREDICATES, f"{output}/edges"
    )
    nodes = save(extraction.all_actors, extraction.ACTOR_PREDICATES, f"{output}/nodes")
    return completeness.snapshot_summary(
        cleaning.clean_edges(edges, labels, conventions),
        cleaning.clean_nodes(nodes, conventions),
        labels,
    )


def validate_snapshots(
    spark: SparkSession,
    edges_path: str,
    nodes_path: str,
    labels_path: str | None,
    output: str,
) -> DataFrame:
    """Check that the raw snapshots have their required columns, and count rule violations.

    Invalid rows are saved under ``output`` as the tables ``edges`` and ``nodes``.
    """
    edges = read_edges(spark, edges_path)
    nodes = read_nodes(spark, nodes_path)
    violations = {
        "edges": snapshot_audit.edge_violations(
            edges, nodes, read_labels(spark, labels_path)
        ),
        "nodes": snapshot_audit.node_violations(nodes, edges),
    }
    saved = save_tables(violations, output)
    edge_counts = snapshot_audit.count_violations(
        edges, saved["edges"], snapshot_audit.EDGE_RULES
    )
    node_counts = snapshot_audit.count_violations(
        nodes, saved["nodes"], snapshot_audit.NODE_RULES
    )
    return edge_counts.union(node_counts)


def quality_report(
    spark: SparkSession,
    edges_path: str,
    nodes_path: str,
    labels_path: str | None,
    output: str,
    edge_roles: Roles | None = None,
    node_roles: Roles | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Clean the raw snapshots, save all data quality tables, and return the summary metrics.

    The tables are committed atomically as the current version of ``output``. ``edge_roles`` and
    ``node_roles`` are column mappings, as in ``read_snapshot``. A completed report with the same
    inputs is reused.
    """
    edges = read_edges(spark, edges_path, edge_roles)
    nodes = read_nodes(spark, nodes_path, node_roles)
    labels = read_labels(spark, labels_path)
    input_fingerprint = fingerprint(edges, nodes, labels, settings=conventions)
    if is_up_to_date(spark, output, input_fingerprint):
        return read_table(spark, output, name="headline")
    snapshot_builders = {
        "edges": partial(cleaning.clean_edges, edges, labels, conventions),
        "nodes": partial(cleaning.clean_nodes, nodes, conventions),
    }
    with temporary_tables(), new_version(spark, output, input_fingerprint) as folder:
        tables = write_concurrently(spark, snapshot_builders, folder)
        aggregate_edges = partial(network.multilayer_edges, tables["edges"])
        tables |= write_concurrently(
            spark, {"multilayer_edges": aggregate_edges}, folder
        )
        tables |= write_concurrently(
            spark, _analysis_builders(tables, labels, conventions), folder
        )
        tables |= write_concurrently(spark, _summary_builders(tables), folder)
    return tables["headline"]


def _analysis_builders(
    tables: Tables, labels: DataFrame, conventions: Conventions
) -> TableBuilders:
    """Return builders for the tables derived from the cleaned snapshots and aggregated edges."""
    edges = tables["edges"]
    nodes = tables["nodes"]
    links = tables["multilayer_edges"]
    labelled_edges = edges.withColumn(SHORT_LABEL, F.coalesce(SHORT_LABEL, LAYER))
    labelled_links = cleaning.add_short_labels(links, labels, or_own_name=True)
    node_fields = (*completeness.NODE_FIELDS, *conventions.authorities)
    return {
        "cumulative_growth": lambda: growth.cumulative_growth(
            links, growth.MULTI_LAYER
        ),
        "growth_both_roles": lambda: growth.neighbourhood_growth(
            links, growth.MULTI_LAYER
        ),
        "node_degrees": lambda: network.node_degrees(links),
        "degree_distribution": lambda: network.degree_distribution(links),
        "multi_layer_nodes": lambda: network.multi_layer_nodes(links),
        "multi_layer_summary": lambda: network.multi_layer_summary(links),
        "duplicate_candidates_day": lambda: duplicates.duplicate_candidates(
            edges, DAY, duplicates.CANDIDATE_DETAIL_FIELDS
        ),
        "duplicate_candidates_year": lambda: duplicates.duplicate_candidates(
            edges, YEAR
        ),
        "duplicate_source_pairs": lambda: duplicates.duplicate_source_pairs(edges),
        "layer_order": lambda: layer_order(labelled_edges),
        "shared_pairs": lambda: edge_overlap.shared_pairs(labelled_links, SHORT_LABEL),
        "shared_letters": lambda: edge_overlap.shared_letters(
            labelled_edges, SHORT_LABEL
        ),
        "layer_flow_matrix": lambda: node_overlap.layer_flow_matrix(nodes, labels),
        "source_summary": lambda: completeness.source_summary(edges, nodes, labels),
        "edge_completeness": lambda: completeness.edge_completeness(
            labelled_edges, layer=SHORT_LABEL
        ),
        "date_precision_profile": lambda: completeness.date_precision_profile(
            labelled_edges, SHORT_LABEL
        ),
        "node_completeness_by_degree": lambda: completeness.node_completeness_by_degree(
            nodes, node_fields, filters=completeness.PERSONS
        ),
        "degree_by_layer_count": lambda: completeness.degree_by_layer_count(nodes),
    }


def _summary_builders(tables: Tables) -> TableBuilders:
    """Return summary table builders, which read the saved analyses to stay consistent with them."""
    order = tables["layer_order"]
    high_degree_nodes = tables["node_degrees"].filter(
        F.col("weighted_degree") >= network.HIGH_DEGREE
    )
    high_degree_growth = tables["growth_both_roles"].join(
        high_degree_nodes, F.col("actor") == F.col("node"), "semi"
    )
    return {
        "headline": lambda: _compute_summary_metrics(tables),
        "high_degree_nodes": lambda: network.rank_by_degree(high_degree_nodes),
        "growth_quantiles": lambda: growth.growth_quantiles(high_degree_growth),
        "actors_by_layer_count": lambda: growth.count_by_rank(
            tables["growth_both_roles"]
        ),
        "exclusive_nodes": lambda: node_overlap.exclusive_nodes(
            tables["nodes"], tables["source_summary"]
        ),
        "overlap_matrix": lambda: edge_overlap.overlap_matrix(
            tables["shared_pairs"], order
        ),
        "shared_letters_matrix": lambda: edge_overlap.overlap_matrix(
            tables["shared_letters"], order
        ),
    }


def _compute_summary_metrics(tables: Tables) -> DataFrame:
    """Return one row of metrics, each a count or column sum over a saved table."""
    one = F.lit(1)
    pairs = tables["duplicate_source_pairs"]
    cross_layer_letters = tables["shared_letters"].filter(
        F.col("layer_a") != F.col("layer_b")
    )
    metric_inputs = {
        "edge_rows": tables["edges"].select(one),
        "node_rows": tables["nodes"].select(one),
        "letters": tables["edges"].select("evt").distinct().select(one),
        "layers": tables["source_summary"].select(one),
        "day_duplicate_pairs": pairs.filter(F.col("date_type") == DAY).select("pairs"),
        "year_duplicate_pairs": pairs.filter(F.col("date_type") == YEAR).select(
            "pairs"
        ),
        "shared_letters": cross_layer_letters.select("weight"),
        "actors": tables["multi_layer_summary"].select("nodes"),
        "multi_layer_actors": tables["multi_layer_summary"].select("multi_layer"),
        "high_degree_actors": tables["multi_layer_summary"].select("high_degree"),
    }
    sums = (
        df.toDF(name).agg(total(name).alias(name)) for name, df in metric_inputs.items()
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sums)
    return unioned.agg(*(total(name).alias(name) for name in metric_inputs))
