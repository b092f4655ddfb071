"""Flatten the knowledge graph into an edge table of letters and a node table of actors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave import vocabulary as v
from letterweave.conventions import ENGLISH
from letterweave.functions.terms import leading_year, to_integer
from letterweave.functions.values import (
    canonical_name,
    join_list,
    min_value,
    sorted_set,
)
from letterweave.operators.layers import LAYER
from letterweave.operators.ranking import number_layers
from letterweave.operators.shuffles import aggregate_by_keys, lookup
from letterweave.operators.triples import (
    Attribute,
    attribute_values,
    labels_in_language,
    filter_by_type,
    get_required_predicates,
    statements,
    get_proxy_statements,
    is_type_statement,
    object_if_predicate,
)
from letterweave.sources import schemas
from letterweave.sources.scratch import materialize_with_stats

LETTER_ATTRIBUTES = (
    Attribute(v.METADATA, v.SENDING_DATE),
    Attribute(v.FONDS),
    Attribute(v.ESTIMATED_YEAR),
    Attribute(v.SENT_FROM, v.LABEL),
    Attribute(v.SENT_TO, v.LABEL),
    Attribute(v.LANGUAGE),
)
BIOGRAPHY_ATTRIBUTES = (
    Attribute(v.LABEL),
    Attribute(v.TYPE, v.LABEL),
    Attribute(v.BIRTH, v.SPAN_BEGIN),
    Attribute(v.DEATH, v.SPAN_END),
    Attribute(v.BORN_IN, v.LABEL),
    Attribute(v.DIED_AT, v.LABEL),
    Attribute(v.OCCUPATION, v.LABEL, ENGLISH),
)
ARCHIVE_NAME = Attribute(v.SOURCE, v.LABEL, ENGLISH)
ACTOR_ATTRIBUTES = (
    Attribute(v.OUT_DEGREE),
    Attribute(v.IN_DEGREE),
    Attribute(v.CORRESPONDENCES),
    Attribute(v.FLORUIT),
    Attribute(v.GENDER, v.LABEL, ENGLISH),
    Attribute(v.SAME_AS),
)
# Predicates required to build the edge and node tables.
_LINKS = {v.TYPE, v.SOURCE, v.PROXY_FOR}
LETTER_PREDICATES = (
    _LINKS | {v.AUTHOR, v.RECIPIENT} | get_required_predicates(*LETTER_ATTRIBUTES)
)
ACTOR_PREDICATES = _LINKS | get_required_predicates(
    *BIOGRAPHY_ATTRIBUTES, *ACTOR_ATTRIBUTES
)
# Node columns that are reduced to a single value (PICKED) or that keep all values (LISTED).
PICKED = {
    "label": v.LABEL,
    "type": v.TYPE,
    "birthyear": v.BIRTH,
    "deathyear": v.DEATH,
    "birthplace": v.BORN_IN,
    "deathplace": v.DIED_AT,
    "gender": v.GENDER,
}
LISTED = {"occupations": v.OCCUPATION, "sources": v.SOURCE, "links": v.SAME_AS}
COUNTED = {
    "out_degree": v.OUT_DEGREE,
    "in_degree": v.IN_DEGREE,
    "num_correspondences": v.CORRESPONDENCES,
}


def _extract_objects(predicate: str) -> Column:
    """Extract the objects for ``predicate`` from an entity's sorted ``facts`` array."""
    return F.filter("facts", lambda fact: fact["p"] == predicate)["o"]


def _explode_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Explode array columns to one row per combination of elements. Empty arrays yield null."""
    for name in columns:
        rows = rows.withColumn(name, F.explode_outer(name))
    return rows


def _get_entity_archives(graph: DataFrame, entity_class: str) -> DataFrame:
    """Return the (``entity``, ``archive``) pairs for an entity class, without deduplicating."""
    return filter_by_type(
        statements(graph, v.SOURCE, "entity", "archive"), "entity", entity_class, graph
    )


def archive_names(graph: DataFrame) -> DataFrame:
    """Return each ``archive`` with its English labels as ``datasource``, minus the alias suffix."""
    labels = labels_in_language(graph, name="archive")
    return materialize_with_stats(
        labels.select("archive", canonical_name(F.col("label")).alias(LAYER))
    )


def list_datasources(graph: DataFrame) -> DataFrame:
    """List the archives that have a metadata record, with each of their English labels."""
    archives = (
        _get_entity_archives(graph, v.RECORD)
        .select(F.col("archive").alias(LAYER))
        .distinct()
    )
    return archives.join(labels_in_language(graph, name=LAYER), LAYER)


def letters_per_source(graph: DataFrame, names: DataFrame) -> DataFrame:
    """Count distinct letters for each name from ``archive_names``."""
    letter_archives = _get_entity_archives(graph, v.LETTER).join(names, "archive")
    return letter_archives.groupBy(LAYER).agg(
        F.count_distinct("entity").alias("letters")
    )


def actors_per_source(graph: DataFrame, names: DataFrame) -> DataFrame:
    """Count distinct canonical actors with a proxy under each name from ``archive_names``."""
    proxy_archives = get_proxy_statements(graph, [v.SOURCE]).withColumnRenamed(
        "o", "archive"
    )
    actor_archives = filter_by_type(proxy_archives, "person", v.ACTOR, graph).join(
        names, "archive"
    )
    return actor_archives.groupBy(LAYER).agg(F.count_distinct("person").alias("actors"))


def source_totals(graph: DataFrame) -> DataFrame:
    """Count letters and actors for archives that have both, ranked by descending letter count."""
    names = archive_names(graph)
    totals = letters_per_source(graph, names).join(
        actors_per_source(graph, names), LAYER
    )
    return number_layers(totals, F.desc("letters"), LAYER)


def resolve_proxies(
    letters: DataFrame, graph: DataFrame, subgraph: DataFrame | None = None
) -> DataFrame:
    """Add each letter's canonical ``source`` and ``target``, one row per combination.

    Endpoints are joined rather than collected into arrays because a circular letter can have any
    number of recipients. If given, ``subgraph`` must contain all statements about these letters.
    """
    subgraph = graph if subgraph is None else subgraph
    proxy_to_actor = statements(graph, v.PROXY_FOR, "proxy", "person").distinct()
    endpoint_triples = subgraph.filter(F.col("p").isin(v.AUTHOR, v.RECIPIENT)).select(
        "s", "p", "o"
    )
    # A role bitmask keeps the source and target plans identical, so Spark runs the proxy join once.
    participants = (
        lookup(endpoint_triples.toDF("evt", "p", "proxy"), proxy_to_actor, ["proxy"])
        .groupBy("evt", "person")
        .agg(F.bit_or(F.when(F.col("p") == v.AUTHOR, 1).otherwise(2)).alias("roles"))
    )
    for bit, name in enumerate(("source", "target")):
        endpoints = participants.filter(F.getbit("roles", F.lit(bit)) == 1).select(
            "evt", "person"
        )
        letters = letters.join(endpoints.toDF("evt", name), "evt", "left")
    return letters


def _flatten_letters(
    letter_archives: DataFrame, subgraph: DataFrame, graph: DataFrame
) -> DataFrame:
    """Build edge rows for each letter ``entity`` and archive ``label`` in ``letter_archives``."""
    archive_triples = letter_archives.select("entity", F.lit(v.SOURCE), "label")
    facts = attribute_values(subgraph, graph, LETTER_ATTRIBUTES).union(archive_triples)
    exploded_fields = {
        LAYER: v.SOURCE,
        "date": v.METADATA,
        "fonds": v.FONDS,
        "year": v.ESTIMATED_YEAR,
    }
    list_fields = {
        "sending_place": v.SENT_FROM,
        "target_place": v.SENT_TO,
        "language": v.LANGUAGE,
    }
    letter_attributes = aggregate_by_keys(
        facts, ["s"], sorted_set(F.struct("p", "o")).alias("facts")
    ).select(
        F.col("s").alias("evt"),
        *(
            _extract_objects(predicate).alias(name)
            for name, predicate in exploded_fields.items()
        ),
        *(
            join_list(_extract_objects(predicate)).alias(name)
            for name, predicate in list_fields.items()
        ),
    )
    letters = _explode_columns(letter_attributes, exploded_fields).filter(
        F.col(LAYER).isNotNull()
    )
    return resolve_proxies(letters, graph, subgraph).select(*schemas.EDGE_COLUMNS)


def letters_of_source(graph: DataFrame, archive: str) -> DataFrame:
    """Build the edge table for the archive with the given IRI."""
    matches_archive = F.col("archive") == archive
    letters = materialize_with_stats(
        _get_entity_archives(graph, v.LETTER).filter(matches_archive).distinct()
    )
    names = materialize_with_stats(
        labels_in_language(graph, name="archive").filter(matches_archive)
    )
    subgraph = graph.join(letters, F.col("s") == F.col("entity"), "semi")
    return _flatten_letters(letters.join(names, "archive"), subgraph, graph)


def all_letters(graph: DataFrame) -> DataFrame:
    """Build the edge table for all archives that have a metadata record.

    A letter gets one row per combination of date, archive name, fonds, year, sender and recipient.
    Its places and languages are concatenated into delimited lists.
    """
    names = materialize_with_stats(list_datasources(graph)).withColumnRenamed(
        LAYER, "archive"
    )
    return _flatten_letters(
        _get_entity_archives(graph, v.LETTER).join(names, "archive"), graph, graph
    )


def _aggregate_actor_attributes(
    graph: DataFrame,
    proxy_attributes: Sequence[Attribute],
    own: Sequence[Attribute] = (),
) -> DataFrame:
    """Build the node columns for actors with any of the given attributes, in a single aggregation."""
    proxy_statements = get_proxy_statements(
        graph, [attribute.predicate for attribute in proxy_attributes]
    )
    facts = (
        attribute_values(
            proxy_statements.withColumnRenamed("person", "s"), graph, proxy_attributes
        )
        .union(attribute_values(graph, graph, own))
        .union(
            graph.filter(is_type_statement(v.ACTOR)).select(
                "s", F.lit(None), F.lit(None)
            )
        )
        .withColumnRenamed("s", "person")
    )

    def extract_value(predicate: str) -> Column:
        value = object_if_predicate(predicate)
        return (
            leading_year(value).cast("bigint")
            if predicate in (v.BIRTH, v.DEATH)
            else value
        )

    # Reduce single-valued columns incrementally to avoid buffering all of a hub actor's proxies.
    actors = aggregate_by_keys(
        facts,
        ["person"],
        (F.bool_or(F.isnull("p")) & (F.count("p") > 0)).alias("is_described_actor"),
        sorted_set(
            F.when(~F.col("p").isin(*PICKED.values()), F.struct("p", "o"))
        ).alias("facts"),
        *(
            min_value(extract_value(predicate)).alias(name)
            for name, predicate in PICKED.items()
        ),
    ).filter("is_described_actor")
    list_columns = {
        name: join_list(_extract_objects(predicate))
        for name, predicate in LISTED.items()
    }
    exploded_columns = {
        **{
            c: F.array_distinct(F.transform(_extract_objects(p), to_integer))
            for c, p in COUNTED.items()
        },
        "floruit": _extract_objects(v.FLORUIT),
    }
    return _explode_columns(
        actors.withColumns(list_columns | exploded_columns), exploded_columns
    )


def actor_biographies(graph: DataFrame) -> DataFrame:
    """Return one name, type, birth and death, plus all occupations, for each actor with a proxy."""
    actors = _aggregate_actor_attributes(
        graph, [*BIOGRAPHY_ATTRIBUTES, Attribute(v.PROXY_FOR)]
    )
    return actors.select(*schemas.BIOGRAPHY_COLUMNS)


def actor_attributes(graph: DataFrame) -> DataFrame:
    """Return the stored values, gender, archives and links of each actor that appears in an archive.

    An actor with multiple values for a stored count or for floruit gets one row per combination.
    """
    actors = _aggregate_actor_attributes(graph, [ARCHIVE_NAME], ACTOR_ATTRIBUTES)
    return actors.filter(F.col("sources").isNotNull()).select(
        *schemas.ATTRIBUTE_COLUMNS
    )


def all_actors(graph: DataFrame) -> DataFrame:
    """Build the node table, equivalent to joining ``actor_biographies`` with ``actor_attributes``."""
    actors = _aggregate_actor_attributes(
        graph, [*BIOGRAPHY_ATTRIBUTES, ARCHIVE_NAME], ACTOR_ATTRIBUTES
    )
    return actors.filter(F.col("sources").isNotNull()).select(*schemas.NODES.names)
