"""Merge node rows that resolve to the same actor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import (
    concat_distinct,
    min_value,
    sorted_set,
    split_list,
)
from letterweave.operators.shuffles import aggregate_by_keys, lookup
from letterweave.sources.schemas import NODES

UNION_COLUMNS = ("occupations", "sources", "links")
SUM_COLUMNS = ("out_degree", "in_degree", "num_correspondences")
SINGLE_VALUE_COLUMNS = tuple(
    name for name in NODES.names if name not in ("person", *UNION_COLUMNS, *SUM_COLUMNS)
)


def merge_nodes(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one raw node row per cluster or unclustered person, with its ``members``.

    List columns are unioned, and count columns are the sum of each member's maximum. All other
    columns take the minimum value.
    """
    clustered_nodes = lookup(
        nodes, clusters.select("person", "cluster_id"), ["person"], "left"
    )
    clustered_nodes = clustered_nodes.withColumn(
        "actor", F.coalesce("cluster_id", "person")
    )
    min_aggs = [min_value(name).alias(name) for name in SINGLE_VALUE_COLUMNS]
    persons = aggregate_by_keys(
        clustered_nodes,
        ["actor", "person"],
        *min_aggs,
        *(F.max(c).alias(c) for c in SUM_COLUMNS),
    )
    sum_aggs = (
        F.sum(F.col(c).cast("decimal(20)")).try_cast("bigint").alias(c)
        for c in SUM_COLUMNS
    )
    actors = aggregate_by_keys(
        persons, ["actor"], *min_aggs, *sum_aggs, sorted_set("person").alias("members")
    )

    elements = (
        clustered_nodes.unpivot("actor", list(UNION_COLUMNS), "list", "element")
        .withColumn("element", F.explode(F.array_remove(split_list("element"), "")))
        .distinct()
    )
    list_aggs = (
        concat_distinct(F.when(F.col("list") == c, F.col("element"))).alias(c)
        for c in UNION_COLUMNS
    )
    merged = actors.join(
        aggregate_by_keys(elements, ["actor"], *list_aggs), "actor", "left"
    )
    return merged.withColumnRenamed("actor", "person").select(*NODES.names, "members")
