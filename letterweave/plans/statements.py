"""Jobs that query the knowledge graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from letterweave import vocabulary as v
from letterweave.conventions import ENGLISH
from letterweave.functions import values
from letterweave.operators import extraction, triples
from letterweave.operators.triples import Step
from letterweave.sources.readers import DataFolder

AUTHORS_OCCUPATIONS = (
    Step(v.AUTHOR),
    Step(v.PROXY_FOR),
    Step(v.PROXY_FOR, inverse=True),
    Step(v.OCCUPATION),
    Step(v.LABEL),
)
ACTORS_ARCHIVES = (Step(v.PROXY_FOR, inverse=True), Step(v.SOURCE), Step(v.LABEL))


def entities_of_type(
    spark: SparkSession, data_dir: str, entity_class: str = v.LETTER
) -> DataFrame:
    """List the entities of the given class."""
    return triples.entities_of_type(DataFolder(spark, data_dir).graph(), entity_class)


def labels_in_language(
    spark: SparkSession, data_dir: str, language: str = ENGLISH
) -> DataFrame:
    """List the graph's labels in the given language."""
    return triples.labels_in_language(DataFolder(spark, data_dir).graph(), language)


def strip_source_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical names of each referenced archive after merging aliases."""
    graph = DataFolder(spark, data_dir).graph()
    archives = (
        triples.statements(graph, v.SOURCE, "entity", "archive")
        .select("archive")
        .distinct()
    )
    return archives.join(extraction.archive_names(graph), "archive").distinct()


def follow_path(
    spark: SparkSession,
    data_dir: str,
    start_class: str = v.LETTER,
    steps: Sequence[Step | str] = AUTHORS_OCCUPATIONS,
    language: str | None = ENGLISH,
    names: tuple[str, str] = ("evt", "occupation"),
) -> DataFrame:
    """Count walks along a property path, by default from letters to their authors' occupations."""
    graph = DataFolder(spark, data_dir).graph()
    path = list(map(Step.of, steps))
    return triples.follow_path(graph, path, start_class, language).toDF(*names, "walks")


def follow_inverse_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each actor's proxies by archive name, using an inverse property path."""
    return follow_path(
        spark, data_dir, v.ACTOR, ACTORS_ARCHIVES, names=("person", "datasource")
    )


def optional_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every actor with its English gender and occupation labels, or null where missing."""
    graph = DataFolder(spark, data_dir).graph()
    paths = {
        "gender": (Step(v.GENDER), Step(v.LABEL)),
        "occupation": AUTHORS_OCCUPATIONS[2:],
    }
    actors = triples.entities_of_type(graph, v.ACTOR, "person")
    return triples.attach_optional(actors, graph, "person", paths, ENGLISH)


def resolve_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every letter with its canonical senders and recipients."""
    graph = DataFolder(spark, data_dir).graph()
    return extraction.resolve_proxies(
        triples.entities_of_type(graph, v.LETTER, "evt"), graph
    )


def concat_distinct(
    spark: SparkSession, data_dir: str, predicate: str = v.LANGUAGE
) -> DataFrame:
    """Concatenate each entity's distinct values for a predicate into a delimited string."""
    statements = triples.statements(
        DataFolder(spark, data_dir).graph(), predicate, "entity", "value"
    )
    return statements.groupBy("entity").agg(
        values.concat_distinct("value").alias("value")
    )


def pick_one(spark: SparkSession, data_dir: str, predicate: str = v.LABEL) -> DataFrame:
    """Select each entity's minimum value for a predicate, so the choice is deterministic."""
    statements = triples.statements(
        DataFolder(spark, data_dir).graph(), predicate, "entity", "value"
    )
    return statements.groupBy("entity").agg(values.min_value("value").alias("value"))


def repair_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the graph's dateTime values to dates, keeping the month of malformed ones."""
    return triples.repair_datetimes(DataFolder(spark, data_dir).triples())
