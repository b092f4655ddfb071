"""Jobs that clean the snapshots, either end to end or one step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.conventions import DEFAULT_CONVENTIONS, Conventions
from letterweave.operators import cleaning, date_audit
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder
from letterweave.sources.scratch import materialize
from letterweave.sources.tables import save_table, save_tables


def clean_letter_edges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Clean the edge snapshot and save the ``edges`` and ``unlabelled_layers`` tables.

    With ``strict``, an archive without a short label fails the job before any output is written.
    """
    data = DataFolder(spark, data_dir)
    edges, labels = data.edges(), data.labels()
    layered = cleaning.merge_aliases(edges, conventions=conventions)
    unlabelled = materialize(cleaning.unlabelled_layers(layered, labels))
    cleaning.report_unlabelled(unlabelled, strict)
    cleaned = cleaning.clean_edges(edges, labels, conventions)
    tables = {"edges": cleaned, "unlabelled_layers": unlabelled}
    return save_tables(tables, output or new_work_folder(spark, "clean-edges"))["edges"]


def clean_actor_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Clean the node snapshot and save it."""
    nodes = cleaning.clean_nodes(DataFolder(spark, data_dir).nodes(), conventions)
    return save_table(nodes, output or new_work_folder(spark, "clean-nodes"))


def merge_source_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map archive aliases in the edges to their canonical names."""
    return cleaning.merge_aliases(DataFolder(spark, data_dir).edges())


def short_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Add each archive's display name to the edges; with ``strict``, fail if any is missing."""
    data = DataFolder(spark, data_dir)
    edges, labels = data.edges(), data.labels()
    if strict:
        cleaning.report_unlabelled(cleaning.unlabelled_layers(edges, labels), strict)
    return cleaning.add_short_labels(edges, labels)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values for missing places and languages in the edges with null."""
    return cleaning.null_sentinels(DataFolder(spark, data_dir).edges())


def classify_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each edge row's raw date by precision."""
    edges = DataFolder(spark, data_dir).edges().withColumn("raw_date", F.col("date"))
    classified = cleaning.normalize_dates(edges, label_missing=True)
    return classified.select("evt", "raw_date", "date_type")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw date with its precision, normalized value and row count."""
    return date_audit.date_dictionary(DataFolder(spark, data_dir).edges())


def split_multivalued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the nodes' occupations, links and archives into arrays."""
    return cleaning.split_lists(DataFolder(spark, data_dir).nodes())


def list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add occupation, link and archive counts to each node."""
    return cleaning.add_list_lengths(split_multivalued(spark, data_dir))


def authority_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each node's links to known external authorities."""
    return cleaning.add_authority_links(split_multivalued(spark, data_dir))


def fill_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the nodes' stored counts with 0."""
    return cleaning.fill_zero_counts(DataFolder(spark, data_dir).nodes())


def total_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each node's total degree, the sum of its stored in-degree and out-degree."""
    return cleaning.add_total_degree(fill_zero_counts(spark, data_dir))
