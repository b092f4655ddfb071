"""Jobs that profile each archive's contents and metadata completeness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from letterweave import reports
from letterweave.conventions import AUTHORITIES
from letterweave.operators import cleaning, completeness
from letterweave.operators.layers import SHORT_LABEL
from letterweave.plans.inputs import (
    cleaned_nodes,
    dated_edges,
    labelled_edges,
    layered_edges,
    nodes_with_arrays,
)
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the letters and actors in each archive."""
    edges = layered_edges(spark, data_dir)
    nodes = nodes_with_arrays(spark, data_dir)
    return completeness.source_summary(
        edges, nodes, DataFolder(spark, data_dir).labels()
    )


def edge_completeness(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = completeness.EDGE_FIELDS,
    layer: str = SHORT_LABEL,
) -> DataFrame:
    """Compute the non-null rate of the date, language and place fields per archive."""
    return completeness.edge_completeness(
        labelled_edges(spark, data_dir), fields, layer
    )


def completeness_by_fonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's non-null values per archival collection, per archive and overall."""
    return completeness.completeness_by_fonds(layered_edges(spark, data_dir))


def date_precision_profile(
    spark: SparkSession, data_dir: str, layer: str = SHORT_LABEL
) -> DataFrame:
    """Compute the distribution of date precision per archive."""
    edges = cleaning.normalize_dates(labelled_edges(spark, data_dir))
    return completeness.date_precision_profile(edges, layer)


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archive's coverage by year and how much of it comes from imprecise dates."""
    return completeness.temporal_coverage(dated_edges(spark, data_dir))


def node_completeness_by_degree(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (*completeness.NODE_FIELDS, *AUTHORITIES),
    thresholds: Sequence[int] = completeness.DEGREE_THRESHOLDS,
    filters: Mapping[str, object] = completeness.PERSONS,
) -> DataFrame:
    """Compute metadata completeness for all actors and for persons at each degree threshold."""
    nodes = cleaned_nodes(spark, data_dir)
    return completeness.node_completeness_by_degree(nodes, fields, thresholds, filters)


def degree_by_layer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stored degrees, grouped by the number of archives an actor appears in."""
    return completeness.degree_by_layer_count(cleaned_nodes(spark, data_dir))


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the full data quality report, save its tables and return the summary metrics."""
    data = DataFolder(spark, data_dir)
    return reports.quality_report(
        spark,
        data.path("letter_edges"),
        data.path("actor_nodes"),
        data.path("source_labels"),
        output or new_work_folder(spark, "report"),
    )
