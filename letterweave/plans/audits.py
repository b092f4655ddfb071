"""Data quality audit jobs for the graph and the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave import reports
from letterweave.operators import date_audit, graph_audit, snapshot_audit
from letterweave.plans.inputs import dated_edges, layered_edges
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the letters, proxies and actors that extraction would drop or duplicate."""
    return graph_audit.graph_integrity_audit(DataFolder(spark, data_dir).graph())


def predicate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many entities of each class have each predicate."""
    return graph_audit.predicate_coverage(DataFolder(spark, data_dir).graph())


def conflicting_actor_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values across archive records for the same actor."""
    return graph_audit.conflicting_actor_facts(DataFolder(spark, data_dir).graph())


def actor_enrichment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the biographical data that each archive's actors gain from other archives."""
    return graph_audit.actor_enrichment_by_source(DataFolder(spark, data_dir).graph())


def validate_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the snapshot rows that violate each rule, and write those rows out."""
    data = DataFolder(spark, data_dir)
    return reports.validate_snapshots(
        spark,
        data.path("letter_edges"),
        data.path("actor_nodes"),
        data.path("source_labels"),
        output or new_work_folder(spark, "violations"),
    )


def reconcile_nodes_with_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each actor's stored degrees and archives with those derived from its letters."""
    data = DataFolder(spark, data_dir)
    return snapshot_audit.reconcile_nodes_with_edges(data.nodes(), data.edges())


def unparsed_date_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats in each archive that match no parsing rule."""
    return date_audit.unparsed_date_patterns(layered_edges(spark, data_dir))


def date_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag letters whose date range is reversed or contradicts their year or sender's lifetime."""
    nodes = DataFolder(spark, data_dir).nodes()
    return date_audit.date_year_conflicts(dated_edges(spark, data_dir), nodes)
