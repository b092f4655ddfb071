"""Query and traverse a table of RDF triples.

A graph may contain duplicate triples; results here do not depend on the number of duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave import vocabulary as v
from letterweave.conventions import ENGLISH
from letterweave.functions.terms import parse_exact_date, is_xsd, repair_date
from letterweave.operators.shuffles import lookup
from letterweave.sources.scratch import ScratchDir, setting, materialize_with_stats
from letterweave.sources.tables import FOLDER_SUFFIX

PREDICATE_FOLDER = re.compile(f"/p(?:{FOLDER_SUFFIX})?=")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Step:
    """One predicate in a property path. An inverse step goes from object to subject."""

    predicate: str
    inverse: bool = False

    @classmethod
    def of(cls, step: Step | str) -> Step:
        """Parse a predicate name (a ``^`` prefix means inverse), or return a ``Step`` unchanged."""
        return (
            cls(step.removeprefix("^"), step.startswith("^"))
            if isinstance(step, str)
            else step
        )


@dataclass(frozen=True)
class Attribute:
    """An attribute read by following ``predicate`` and, optionally, a second predicate ``then``.

    ``language`` filters the values reached through ``then``.
    """

    predicate: str
    then: str | None = None
    language: str | None = None


def abbreviate_iris(graph: DataFrame, namespaces: Mapping[str, str]) -> DataFrame:
    """Rewrite full IRIs as prefixed names, given namespaces such as ``{"rdf:": "http://..."}``."""
    longest_first = sorted(namespaces.items(), key=lambda entry: -len(entry[1]))

    def abbreviate(name: str) -> Column:
        term = F.col(name)
        candidates = (
            F.when(term.startswith(iri), F.overlay(term, F.lit(prefix), 1, len(iri)))
            for prefix, iri in longest_first
        )
        return F.coalesce(*candidates, term)

    object_expr = F.when(F.col("o_kind") == "uri", abbreviate("o")).otherwise(
        F.col("o")
    )
    return graph.withColumns(
        {"o": object_expr, **{c: abbreviate(c) for c in ("s", "p", "datatype")}}
    )


def read_predicate_partitions(
    graph: DataFrame, predicates: Collection[str]
) -> DataFrame:
    """Return the triples for ``predicates`` from an intermediate table partitioned by predicate.

    A plan that filters on many predicates then scans the dump only once and rereads individual
    partitions as needed. A graph that is already partitioned by predicate is returned unchanged.
    """
    if any(map(PREDICATE_FOLDER.search, graph.inputFiles())):
        return graph
    filtered = graph.filter(F.col("p").isin(*sorted(predicates))).select(
        "s", "p", "o", "lang"
    )
    # One concurrent file writer per predicate lets each task write its rows without sorting them.
    with setting(graph.sparkSession, OPEN_FILES, str(len(predicates) + 1)):
        return (
            ScratchDir(graph.sparkSession, "slices")
            .save(filtered, partition_by=["p"])
            .rows
        )


def get_required_predicates(*attributes: Attribute) -> set[str]:
    """Return the predicates needed to resolve the given attributes."""
    return {
        predicate
        for attr in attributes
        for predicate in (attr.predicate, attr.then)
        if predicate
    }


def statements(
    graph: DataFrame, predicate: str, subject_col: str, object_col: str
) -> DataFrame:
    """Select a predicate's subjects and objects under the given aliases, keeping duplicates."""
    return graph.filter(F.col("p") == predicate).select(
        F.col("s").alias(subject_col), F.col("o").alias(object_col)
    )


def is_type_statement(entity_class: str) -> Column:
    return (F.col("p") == v.TYPE) & (F.col("o") == entity_class)


def entities_of_type(
    graph: DataFrame, entity_class: str, name: str = "entity"
) -> DataFrame:
    """Return the distinct subjects of the given class."""
    return (
        graph.filter(is_type_statement(entity_class))
        .select(F.col("s").alias(name))
        .distinct()
    )


def filter_by_type(
    df: DataFrame, column: str, entity_class: str, graph: DataFrame
) -> DataFrame:
    """Keep the rows whose ``column`` references an entity of the given class."""
    return lookup(df, entities_of_type(graph, entity_class, column), [column], "semi")


def labels_in_language(
    graph: DataFrame, language: str = ENGLISH, name: str = "entity"
) -> DataFrame:
    """Return each entity's distinct ``label`` values whose language tag matches exactly."""
    return statements(
        graph.filter(F.col("lang") == language), v.LABEL, name, "label"
    ).distinct()


def follow_path(
    graph: DataFrame,
    steps: Sequence[Step],
    start_class: str | None = None,
    language: str | None = None,
) -> DataFrame:
    """Return each ``entity`` and ``value`` connected by the path, with the number of ``walks``.

    ``language`` filters the triples of the last step. The path is evaluated in reverse, and walk
    counts are aggregated after each step instead of enumerating the walks. The cost of traversing
    a high-degree node and back is therefore linear in its degree rather than quadratic.
    """
    if not steps:
        raise ValueError("a path needs at least one step")

    def get_step_edges(triples: DataFrame, step: Step, target_col: str) -> DataFrame:
        aliases = (target_col, "entity") if step.inverse else ("entity", target_col)
        return statements(triples, step.predicate, *aliases).distinct()

    last_step_triples = (
        graph if language is None else graph.filter(F.col("lang") == language)
    )
    walk_counts = materialize_with_stats(
        get_step_edges(last_step_triples, steps[-1], "value")
    ).withColumn("walks", F.lit(1).cast("bigint"))
    for step in reversed(steps[:-1]):
        walk_counts = (
            get_step_edges(graph, step, "via")
            .join(walk_counts.withColumnRenamed("entity", "via"), "via")
            .groupBy("entity", "value")
            .agg(F.sum("walks").alias("walks"))
        )
    if start_class is not None:
        walk_counts = walk_counts.join(entities_of_type(graph, start_class), "entity")
    return walk_counts.select("entity", "value", "walks")


def attach_optional(
    entities: DataFrame,
    graph: DataFrame,
    join_key: str,
    paths: Mapping[str, Sequence[Step]],
    language: str | None = None,
) -> DataFrame:
    """Left-join one column per path starting at ``join_key``.

    Multiple matches produce multiple rows, and no match produces null.
    """
    for name, steps in paths.items():
        values = follow_path(graph, steps, language=language).select(
            F.col("entity").alias(join_key), F.col("value").alias(name)
        )
        entities = entities.join(values, join_key, "left")
    return entities


def _case_by_predicate(mapping: Mapping[str, str | None]) -> Column:
    return F.coalesce(*(F.when(F.col("p") == p, value) for p, value in mapping.items()))


def attribute_values(
    subjects: DataFrame, graph: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return the ``(s, p, o)`` triples of ``subjects`` with objects resolved to attribute values.

    A single join against ``graph`` resolves all attributes, so extra attributes add no scans or
    shuffles, and values of different attributes never form a cross product. Duplicates are kept.
    Each attribute must have a unique predicate.
    """
    direct_predicates = [a.predicate for a in attributes if a.then is None]
    linked_attrs = [a for a in attributes if a.then is not None]
    direct_values = subjects.filter(F.col("p").isin(direct_predicates)).select(
        "s", "p", "o"
    )
    if not linked_attrs:
        return direct_values

    links = subjects.filter(
        F.col("p").isin([a.predicate for a in linked_attrs])
    ).select(
        "s",
        "p",
        "o",
        _case_by_predicate({a.predicate: a.then for a in linked_attrs}).alias("then"),
    )
    targets = (
        graph.filter(F.col("p").isin(sorted({a.then for a in linked_attrs})))
        .select(
            F.col("s").alias("o"),
            F.col("p").alias("then"),
            F.col("o").alias("value"),
            "lang",
        )
        .distinct()
    )
    required_lang = _case_by_predicate(
        {a.predicate: a.language for a in linked_attrs}
    ).cast("string")
    linked_values = links.join(targets, ["o", "then"]).filter(
        required_lang.isNull() | (required_lang == F.col("lang"))
    )
    return direct_values.union(linked_values.select("s", "p", "value"))


def object_if_predicate(predicate: str) -> Column:
    """Return the triple's object if its predicate matches, otherwise null."""
    return F.when(F.col("p") == predicate, F.col("o"))


def get_proxy_statements(graph: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return the proxy triples with the given predicates as ``(person, proxy, p, o)``."""
    links = statements(graph, v.PROXY_FOR, "proxy", "person").distinct()
    triples = graph.filter(F.col("p").isin(*predicates)).select(
        F.col("s").alias("proxy"), "p", "o"
    )
    # Most of these triples describe letters, so use a shuffle hash join to avoid sorting them.
    return lookup(triples, links.hint("shuffle_hash"), ["proxy"]).select(
        "person", "proxy", "p", "o"
    )


def repair_datetimes(graph: DataFrame) -> DataFrame:
    """Return each distinct dateTime triple with its date and status: parsed, repaired or failed."""
    exact_date = F.col("exact")
    status = (
        F.when(exact_date.isNotNull(), "parsed")
        .when(F.col("date_value").isNotNull(), "repaired")
        .otherwise("failed")
    )
    return (
        graph.filter(is_xsd(F.col("datatype"), "dateTime"))
        .select("s", "p", "o")
        .distinct()
        .withColumn("exact", parse_exact_date(F.col("o")))
        .withColumn("date_value", F.coalesce(exact_date, repair_date(F.col("o"))))
        .select("s", "p", "o", "date_value", status.alias("status"))
    )
