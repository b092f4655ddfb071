"""Jobs that extract tables from the knowledge graph.

Snapshot jobs always save their result, to ``output`` or by default to a new work folder. Other jobs
save only if ``output`` is given. Rerunning on an unchanged graph does not rewrite the snapshot.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from letterweave import reports
from letterweave.operators import extraction
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder
from letterweave.sources.tables import fingerprint, save_table

MAIN_ARCHIVE = "http://kg.example/sources/s01"


def _resolve_destination(
    graph: DataFrame, output: str | None, kind: str
) -> tuple[str, str | None]:
    """Return the output path and the input fingerprint used to detect a stale extract.

    The fingerprint is None for a new work folder, which has no previous output to check.
    """
    if output is None:
        return new_work_folder(graph.sparkSession, "extract"), None
    return output, fingerprint(graph, settings=kind)


def list_datasources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the archives that have metadata records, with their English names."""
    return save_table(
        extraction.list_datasources(DataFolder(spark, data_dir).graph()), output
    )


def letters_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's letters in the graph."""
    graph = DataFolder(spark, data_dir).graph()
    return extraction.letters_per_source(graph, extraction.archive_names(graph))


def actors_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's canonical actors in the graph."""
    graph = DataFolder(spark, data_dir).graph()
    return extraction.actors_per_source(graph, extraction.archive_names(graph))


def source_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count letters and actors per archive directly from the graph."""
    return save_table(
        extraction.source_totals(DataFolder(spark, data_dir).graph()), output
    )


def letters_of_source(
    spark: SparkSession,
    data_dir: str,
    archive: str = MAIN_ARCHIVE,
    output: str | None = None,
) -> DataFrame:
    """Flatten one archive's letters into an edge table and save it."""
    graph = DataFolder(spark, data_dir).graph()
    extract_fn = partial(extraction.letters_of_source, archive=archive)
    dest = _resolve_destination(graph, output, archive)
    return reports.save_extract(graph, extract_fn, extraction.LETTER_PREDICATES, *dest)


def all_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the edge snapshot of all archives."""
    graph = DataFolder(spark, data_dir).graph()
    dest = _resolve_destination(graph, output, "edges")
    return reports.save_extract(
        graph, extraction.all_letters, extraction.LETTER_PREDICATES, *dest
    )


def actor_biographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each actor's biographical fields from its proxies."""
    return extraction.actor_biographies(DataFolder(spark, data_dir).graph())


def actor_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each actor's stored counts, gender, archives and external links."""
    return extraction.actor_attributes(DataFolder(spark, data_dir).graph())


def all_actors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the node snapshot."""
    graph = DataFolder(spark, data_dir).graph()
    dest = _resolve_destination(graph, output, "nodes")
    return reports.save_extract(
        graph, extraction.all_actors, extraction.ACTOR_PREDICATES, *dest
    )


def graph_to_source_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Extract snapshots from the graph, save and clean them, and summarize each archive."""
    data = DataFolder(spark, data_dir)
    folder = output or new_work_folder(spark, "snapshots")
    return reports.summarize_graph(data.graph(), data.labels(), folder, rebuild)
