"""Tests for query plan properties that affect performance on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from letterweave import vocabulary as v
from letterweave.functions.dates import DAY, YEAR
from letterweave.operators import duplicates, graph_audit, shuffles, triples
from letterweave.operators.ranking import number_rows
from letterweave.operators.shuffles import lookup, salted_lookup, skew_join
from letterweave.plans import completeness, extraction, network, overlap
from letterweave.plans.duplicates import duplicate_candidates_same_source
from letterweave.sources.scratch import ScratchDir
from tests.compare import assert_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that small tables are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_against_own_aggregate_splits_skewed_partition(spark, as_if_large, how):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string"))
    )
    joined_df = lookup(df, df.groupBy("key").count().filter("count > 0"), ["key"], how)
    assert len(joined_df.collect()) == (0 if how == "anti" else 30_000)
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("frequency", ["count", None])
def test_salted_lookup_distributes_hot_key_without_aqe(
    spark, as_if_large, configure, monkeypatch, frequency
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(shuffles, "SALT_ROWS", 100)
    df = spark.range(30_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    key_counts = ScratchDir(spark, "test").save(df.groupBy("key").count())
    joined_df = salted_lookup(df, key_counts, ["key"], frequency)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2_500


def test_attribute_values_splits_skewed_partition(spark, as_if_large, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    graph = spark.range(30_000, numPartitions=8).selectExpr(
        "stack(2, md5(string(id)), 'from', string(id * sign(id % 3)), string(id * 1d), 'name', 'x')"
        " AS (s, p, o)",
        "string(NULL) AS lang",
    )
    places_df = triples.attribute_values(
        graph, graph, [triples.Attribute("from", "name")]
    )
    assert len(places_df.collect()) == 30_000 and "skew=true" in get_physical_plan(
        places_df
    )


@pytest.mark.parametrize("letters", [300, 900])
def test_predicate_coverage_scales_partitions_with_input_size(
    spark, monkeypatch, letters
):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 100)
    graph = spark.range(letters).selectExpr(
        f"stack(2, string(id), '{v.TYPE}', 'Letter', '0', 'to', string(id % 200)) AS (s, p, o)"
    )
    coverage_df = graph_audit.predicate_coverage(graph)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(s#.*?(\d+)\)", get_physical_plan(coverage_df)
    )
    assert set(map(int, partition_counts)) == {2 * letters // 100}
    assert_rows(
        coverage_df.drop("entity_class", "share"),
        [(v.TYPE, letters, letters, 0, 1), ("to", letters, 1, 1, 200)],
    )


def test_overlap_scans_edges_once_and_duplicates_avoid_collecting_ids(
    spark, small_data
):
    assert (
        get_physical_plan(overlap.overlap_matrix(spark, small_data)).count(
            "letter_edges.parquet"
        )
        == 1
    )
    plan = get_physical_plan(duplicate_candidates_same_source(spark, small_data))
    assert not re.search(r"collect_list\([^)]*evt", plan)


def test_skew_join_distributes_output_when_both_sides_are_skewed(spark, as_if_large):
    left_df = spark.range(300).select(F.lit("hot").alias("key"), F.col("id").alias("a"))
    joined_df = skew_join(left_df, left_df.toDF("key", "b"), ["key"], block_rows=10)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_number_rows_stays_distributed_with_many_ties(spark, as_if_large):
    df = spark.range(3_000).withColumn(
        "score", F.greatest(F.col("id") - 1_000, F.lit(0))
    )
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    numbered_df = number_rows(df, F.desc("score"), "id")
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 8


def test_counts_pairs_in_large_group_without_materializing_them(spark):
    block_size = 150_000
    is_year_only = F.col("id") >= 2 * block_size
    edges = spark.range(3 * block_size).select(
        F.col("id").cast("string").alias("evt"),
        F.when(is_year_only, YEAR).otherwise(DAY).alias("date_type"),
        F.when(is_year_only, "1850").otherwise("07-03-1850").alias("date"),
        F.when(F.col("id") < block_size, "X").otherwise("Y").alias("datasource"),
        F.lit("a").alias("source"),
        F.lit("b").alias("target"),
        (F.col("id") % block_size).cast("string").alias("language"),
    )
    total_pairs = block_size * (2 * block_size - 1)
    within_layer_pairs = block_size * (block_size - 1) // 2
    pair_counts = {
        "XX": within_layer_pairs,
        "XY": block_size**2,
        "YY": within_layer_pairs,
    }
    assert_rows(
        duplicates.duplicate_source_pairs(edges).drop("date_type"),
        [(*layers, count, total_pairs) for layers, count in pair_counts.items()],
    )
    assert_rows(
        duplicates.duplicate_field_agreement(edges, ["language"]),
        [("X", "Y", "language", block_size, block_size**2 - block_size, 0, 0, 0)],
    )
    mixed_precision_df = duplicates.mixed_precision_duplicates(edges)
    assert_rows(
        mixed_precision_df.groupBy("candidates").count(), [(block_size, block_size)]
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (network.node_degrees, {"datasource source target"}),
        (
            completeness.date_precision_profile,
            {"date datasource", "datasource short_label"},
        ),
        (
            completeness.source_summary,
            {"evt datasource", "sources", "datasource short_label"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_data, configure, job, scans):
    configure("spark.sql.maxMetadataStringLength", "1000")
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, small_data))
    )
    assert {" ".join(re.findall(r"(\w+):", schema)) for schema in read_schemas} == scans


def test_all_graph_scans_use_predicate_pushdown(spark, small_data, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    for job in (extraction.actor_biographies, extraction.actor_attributes):
        plan = get_physical_plan(job(spark, small_data))
        pushed_filters = re.findall(
            r"triples\.parquet.*PushedFilters: \[(.*)\], ReadSchema", plan
        )
        assert pushed_filters and all(
            re.search(r"(EqualTo|In)\(p,", filters) for filters in pushed_filters
        )
