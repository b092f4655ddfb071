"""Data quality checks on the knowledge graph before it is flattened."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntFlag, auto
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave import vocabulary as v
from letterweave.functions.terms import leading_year
from letterweave.functions.values import true_condition_names, record, sorted_set
from letterweave.operators.extraction import list_datasources
from letterweave.operators.layers import LAYER
from letterweave.operators.shuffles import aggregate_by_keys, task_count
from letterweave.operators.triples import (
    Attribute,
    attribute_values,
    entities_of_type,
    labels_in_language,
    filter_by_type,
    statements,
    get_proxy_statements,
    is_type_statement,
    object_if_predicate,
)
from letterweave.sources.scratch import materialize_with_stats

BIOGRAPHICAL_PREDICATES = (v.BIRTH, v.DEATH, v.BORN_IN, v.DIED_AT, v.OCCUPATION)
SINGLE_VALUED_FIELDS = {
    "label": Attribute(v.LABEL),
    "type": Attribute(v.TYPE),
    "birthplace": Attribute(v.BORN_IN),
    "deathplace": Attribute(v.DIED_AT),
    "birthyear": Attribute(v.BIRTH, v.SPAN_BEGIN),
    "deathyear": Attribute(v.DEATH, v.SPAN_END),
}


class EntityFlag(IntFlag):
    """Entity properties, encoded as bit flags so a single aggregation can combine them."""

    LETTER = auto()
    ACTOR = auto()
    HAS_AUTHOR = auto()
    HAS_RECIPIENT = auto()
    IN_EXTRACTED_ARCHIVE = auto()
    NAMED_IN_LETTER = auto()
    RESOLVES = auto()
    RESOLVES_TWICE = auto()
    HAS_PROXY = auto()
    HAS_NAMED_ARCHIVE = auto()


def _compute_entity_flags(graph: DataFrame) -> DataFrame:
    """Return one row per ``entity`` with its ``EntityFlag`` bitmask in ``facts``."""
    flag_conditions = {
        EntityFlag.LETTER: is_type_statement(v.LETTER),
        EntityFlag.ACTOR: is_type_statement(v.ACTOR),
        EntityFlag.HAS_AUTHOR: F.col("p") == v.AUTHOR,
        EntityFlag.HAS_RECIPIENT: F.col("p") == v.RECIPIENT,
        EntityFlag.RESOLVES: F.col("p") == v.PROXY_FOR,
    }
    direct_flags = graph.filter(reduce(or_, flag_conditions.values())).select(
        F.col("s").alias("entity"),
        F.coalesce(
            *(
                F.when(condition, int(flag))
                for flag, condition in flag_conditions.items()
            )
        ).alias("fact"),
    )

    proxy_links = statements(graph, v.PROXY_FOR, "s", "o").distinct()
    sources = statements(graph, v.SOURCE, "s", LAYER)
    extracted_sources = sources.join(
        materialize_with_stats(list_datasources(graph)), LAYER, "semi"
    )
    named_sources = sources.join(
        materialize_with_stats(labels_in_language(graph, name=LAYER)), LAYER, "semi"
    )
    role_triples = graph.filter(F.col("p").isin(v.AUTHOR, v.RECIPIENT))
    entities_by_flag = {
        EntityFlag.IN_EXTRACTED_ARCHIVE: extracted_sources.select("s"),
        EntityFlag.NAMED_IN_LETTER: filter_by_type(
            role_triples, "s", v.LETTER, graph
        ).select("o"),
        EntityFlag.RESOLVES_TWICE: proxy_links.groupBy("s")
        .count()
        .filter(F.col("count") > 1)
        .select("s"),
        EntityFlag.HAS_PROXY: proxy_links.select("o"),
        EntityFlag.HAS_NAMED_ARCHIVE: proxy_links.join(named_sources, "s").select("o"),
    }
    derived_flags = (
        df.withColumn("fact", F.lit(int(flag))) for flag, df in entities_by_flag.items()
    )
    all_flags = reduce(DataFrame.union, derived_flags, direct_flags)
    return all_flags.groupBy("entity").agg(F.bit_or("fact").alias("facts"))


def graph_integrity_audit(graph: DataFrame) -> DataFrame:
    """Report entities that extraction would drop, duplicate or leave with a missing endpoint."""

    def has_flag(flag: EntityFlag) -> Column:
        return F.col("facts").bitwiseAND(int(flag)) != 0

    is_letter = has_flag(EntityFlag.LETTER)
    is_actor = has_flag(EntityFlag.ACTOR)
    has_proxy = has_flag(EntityFlag.HAS_PROXY)
    issues = {
        "letter_not_extracted": is_letter & ~has_flag(EntityFlag.IN_EXTRACTED_ARCHIVE),
        "no_author": is_letter & ~has_flag(EntityFlag.HAS_AUTHOR),
        "no_recipient": is_letter & ~has_flag(EntityFlag.HAS_RECIPIENT),
        "unresolved_proxy": has_flag(EntityFlag.NAMED_IN_LETTER)
        & ~has_flag(EntityFlag.RESOLVES),
        "ambiguous_proxy": has_flag(EntityFlag.RESOLVES_TWICE),
        "untyped_actor": has_proxy & ~is_actor,
        "actor_without_proxy": is_actor & ~has_proxy,
        "actor_without_source": is_actor
        & has_proxy
        & ~has_flag(EntityFlag.HAS_NAMED_ARCHIVE),
    }
    return _compute_entity_flags(graph).select(
        F.explode(true_condition_names(issues)).alias("issue"), "entity"
    )


def predicate_coverage(graph: DataFrame) -> DataFrame:
    """Count entities with at least one value and with multiple values, per class and predicate."""
    num_partitions = task_count(graph.sparkSession, graph.count())
    # Salt by object hash: equal objects share a salt, so a hot key's partial distinct counts can be summed.
    value_counts = (
        graph.select(
            "s", "p", "o", F.pmod(F.xxhash64("o"), F.lit(num_partitions)).alias("salt")
        )
        .repartition(num_partitions, "s", "salt")
        .groupBy("s", "salt", "p")
        .agg(F.count_distinct("o").alias("n"))
        .repartition(num_partitions, "s")
        .groupBy("s", F.col("p").alias("predicate"))
        .agg(F.sum("n").alias("n"))
    )
    classes = (
        statements(graph, v.TYPE, "s", "entity_class")
        .repartition(num_partitions, "s")
        .distinct()
    )
    coverage = (
        value_counts.join(classes.hint("merge"), "s")
        .groupBy("entity_class", "predicate")
        .agg(
            F.count("*").alias("with_value"),
            F.count_if(F.col("n") > 1).alias("multi_valued"),
            F.max("n").alias("max_values"),
        )
    )
    # Every entity in a class has a type, so the highest predicate count equals the class size.
    class_size = F.max("with_value").over(Window.partitionBy("entity_class"))
    return coverage.select(
        "entity_class",
        "predicate",
        class_size.alias("entities"),
        "with_value",
        "multi_valued",
        "max_values",
        (F.col("with_value") / class_size).alias("share"),
    )


def conflicting_actor_facts(graph: DataFrame) -> DataFrame:
    """Find single-valued node fields that have conflicting values across an actor's proxies."""
    attributes = list(SINGLE_VALUED_FIELDS.values())
    proxy_statements = get_proxy_statements(
        graph, [attribute.predicate for attribute in attributes]
    )
    values = attribute_values(
        proxy_statements.withColumn("s", F.struct("person", "proxy")), graph, attributes
    )
    field = F.coalesce(
        *(
            F.when(F.col("p") == attr.predicate, name)
            for name, attr in SINGLE_VALUED_FIELDS.items()
        )
    )
    is_year = F.col("p").isin(v.BIRTH, v.DEATH)
    candidate = F.when(is_year, leading_year(F.col("o"))).otherwise(F.col("o"))
    return (
        values.select("s.*", field.alias("field"), candidate.alias("candidate"))
        .filter(F.col("candidate").isNotNull())
        .groupBy("person", "field")
        .agg(
            sorted_set("candidate").alias("candidates"),
            F.count_distinct("proxy").alias("n_proxies"),
        )
        .filter(F.array_size("candidates") > 1)
        .join(entities_of_type(graph, v.ACTOR, "person"), "person")
    )


def actor_enrichment_by_source(
    graph: DataFrame, predicates: Sequence[str] = BIOGRAPHICAL_PREDICATES
) -> DataFrame:
    """Count each archive's actors with each predicate, using its own proxies versus all proxies."""
    flags = [f"has_{i}" for i in range(len(predicates))]
    proxies = aggregate_by_keys(
        get_proxy_statements(graph, [v.SOURCE, *predicates]),
        ["person", "proxy"],
        F.collect_set(object_if_predicate(v.SOURCE)).alias("archives"),
        *(F.bool_or(F.col("p") == p).alias(flag) for p, flag in zip(predicates, flags)),
    )
    actor_window = Window.partitionBy("person")
    memberships = (
        proxies.withColumn("source_iri", F.explode_outer("archives"))
        .groupBy("person", "source_iri")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
        .withColumns({f"any_{flag}": F.max(flag).over(actor_window) for flag in flags})
        .filter(F.col("source_iri").isNotNull())
        .join(entities_of_type(graph, v.ACTOR, "person"), "person")
    )
    counts = (
        record(
            predicate=F.lit(predicate),
            actors=F.count("*"),
            own=F.count_if(flag),
            combined=F.count_if(f"any_{flag}"),
        )
        for predicate, flag in zip(predicates, flags)
    )
    return (
        memberships.groupBy("source_iri")
        .agg(F.array(*counts).alias("counts"))
        .select("source_iri", F.inline("counts"))
        .withColumn("gain", (F.col("combined") - F.col("own")) / F.col("actors"))
    )
