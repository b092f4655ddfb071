"""Data quality checks that validate the edge and node snapshots against each other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import (
    canonical_name,
    record,
    sorted_set,
    split_list,
    total,
    zero_if_null,
)
from letterweave.operators.layers import LAYER
from letterweave.operators.network import SENDER, explode_endpoints
from letterweave.operators.shuffles import lookup
from letterweave.sources.scratch import materialize_with_stats

EDGE_RULES = (
    "repeated_edge",
    "missing_endpoint",
    "self_loop",
    "unknown_endpoint",
    "unlisted_layer",
)
NODE_RULES = ("repeated_person", "no_sources", "unused_person")


def _explode_violations(
    df: DataFrame, columns: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    entries = (
        record(rule=F.lit(rule), violations=n.cast("bigint"))
        for rule, n in counts.items()
    )
    return df.select(F.inline(F.array(*entries)), *columns).filter(
        F.col("violations") > 0
    )


def _unknown_actors(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``person`` that is an edge endpoint but is missing from the node table."""
    return (
        nodes.select("person", F.lit(True).alias("has_row"))
        .union(explode_endpoints(edges).select("node", F.lit(False)))
        .groupBy("person")
        .agg(F.bool_or("has_row").alias("has_row"))
        .filter(~F.col("has_row"))
    )


def edge_violations(edges: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the violation count for each distinct raw edge row and each ``rule`` it violates."""
    source = F.col("source")
    target = F.col("target")
    row_count = F.col("_copies")
    distinct_edges = edges.groupBy(*edges.columns).agg(F.count("*").alias("_copies"))
    unknown_actors = materialize_with_stats(_unknown_actors(edges, nodes))
    for endpoint in ("source", "target"):
        unknown_endpoints = unknown_actors.select(
            F.col("person").alias(endpoint), F.lit(True).alias(f"_no_{endpoint}")
        )
        distinct_edges = lookup(distinct_edges, unknown_endpoints, [endpoint], "left")
    known_layers = labels.select(F.col(LAYER).alias("_listed"))
    distinct_edges = distinct_edges.join(
        known_layers, canonical_name(F.col(LAYER)) == F.col("_listed"), "left"
    )

    violation_counts = {
        "repeated_edge": row_count - 1,
        "missing_endpoint": F.when(source.isNull() | target.isNull(), row_count),
        "self_loop": F.when(source == target, row_count),
        "unknown_endpoint": F.when(
            F.col("_no_source") | F.col("_no_target"), row_count
        ),
        "unlisted_layer": F.when(F.col("_listed").isNull(), row_count),
    }
    return _explode_violations(distinct_edges, edges.columns, violation_counts)


def node_violations(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the violation count for each distinct raw node row and each ``rule`` it violates.

    If a person has multiple rows, all but the one that sorts first count as duplicates.
    """
    row_count = F.col("_copies")
    row_struct = F.struct(*nodes.columns)
    distinct_nodes = nodes.groupBy(*nodes.columns).agg(F.count("*").alias("_copies"))
    referenced_people = explode_endpoints(edges).select(
        F.col("node").alias("person"), F.lit(True).alias("_used")
    )
    people = (
        nodes.groupBy("person")
        .agg(F.min(row_struct).alias("_first"))
        .join(referenced_people.distinct(), "person", "left")
    )
    violation_counts = {
        "repeated_person": row_count - (row_struct == F.col("_first")).cast("int"),
        "no_sources": F.when(
            F.col("sources").isNull() | (F.col("sources") == ""), row_count
        ),
        "unused_person": F.when(F.col("_used").isNull(), row_count),
    }
    return _explode_violations(
        lookup(distinct_nodes, people, ["person"]), nodes.columns, violation_counts
    )


def count_violations(
    df: DataFrame, violations: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Return the number of rows ``checked`` in ``df`` and the total ``violations`` per rule."""
    checked_counts = df.agg(F.count("*").alias("checked")).withColumn(
        "rule", F.explode(F.lit(list(rules)))
    )
    return (
        checked_counts.unionByName(
            violations.select("rule", "violations"), allowMissingColumns=True
        )
        .groupBy("rule")
        .agg(total("checked").alias("checked"), total("violations").alias("violations"))
    )


def reconcile_nodes_with_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compare each person's stored degrees and archives with those derived from the raw edges."""
    declared = (
        nodes.withColumn("layer", F.explode_outer(split_list("sources")))
        .groupBy("person")
        .agg(
            F.max(zero_if_null("out_degree")).alias("stored_out"),
            F.max(zero_if_null("in_degree")).alias("stored_in"),
            sorted_set(canonical_name(F.col("layer"))).alias("declared"),
        )
    )
    endpoints = explode_endpoints(edges, "evt", LAYER).withColumnRenamed(
        "node", "person"
    )
    is_sender = F.col("type") == SENDER
    observed_degrees = (
        endpoints.select("person", "type", "evt")
        .distinct()
        .groupBy("person")
        .agg(
            F.count_if(is_sender).alias("observed_out"),
            F.count_if(~is_sender).alias("observed_in"),
        )
    )
    observed_layers = (
        endpoints.select("person", LAYER)
        .distinct()
        .groupBy("person")
        .agg(sorted_set(canonical_name(F.col(LAYER))).alias("observed"))
    )

    def set_difference(left_col: str, right_col: str) -> Column:
        arrays = (F.coalesce(name, F.array()) for name in (left_col, right_col))
        return F.array_except(*arrays).alias(f"{left_col}_only")

    return declared.join(
        observed_degrees.join(observed_layers, "person"), "person", "full"
    ).select(
        "person",
        F.col("declared").isNotNull().alias("in_nodes"),
        "stored_out",
        "stored_in",
        zero_if_null("observed_out").alias("observed_out"),
        zero_if_null("observed_in").alias("observed_in"),
        set_difference("declared", "observed"),
        set_difference("observed", "declared"),
    )
