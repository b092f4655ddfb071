"""Tests for the analysis operators on a network small enough to verify by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY, YEAR
from letterweave.operators import (
    cleaning,
    completeness,
    duplicates,
    edge_overlap,
    growth,
    network,
    node_overlap,
)
from letterweave.operators.growth import Cohort
from letterweave.operators.layers import LAYER, layer_order
from tests.builders import letter, table
from tests.compare import assert_rows

LETTERS = [
    letter("e1", "a", "b", "X", date="1850-03-07"),
    letter("e2", "a", "b", "X", date="7.3.1850"),
    letter("e3", "a", "b", "Y", date="1850/3/7"),
    letter("e4", "a", "b", "Y", date="1851"),
    letter("e5", "a", "b", "Z", date="[1851]"),
    letter("e6", "a", "c", "X", date="1852-54"),
    letter("e7", "a", "d", "Y", date="s.a."),
    letter("e8", "b", "a", "X"),
    letter("e9", "c", "d", "Z", date="1860-01-02"),
    letter("e10", "c", "d", "Z", date="2.1.1860"),
]
SOURCES = {
    "a": "X;Y;Z",
    "b": "X;Y;Z",
    "c": "X;Z",
    "d": "Y;Z",
    "e": "X",
    "f": None,
    "g": "W",
}


@pytest.fixture(scope="module")
def edges(spark):
    return cleaning.normalize_dates(table(spark, "letter_edges", LETTERS))


@pytest.fixture(scope="module")
def nodes(spark):
    rows = [
        {"person": person, "sources": sources} for person, sources in SOURCES.items()
    ]
    return cleaning.clean_nodes(table(spark, "actor_nodes", rows))


def only(nodes, *person_ids):
    return nodes.filter(F.col("person").isin(*person_ids)).select(
        F.col("person").alias("node")
    )


def test_source_summary(spark, edges, nodes):
    labels_df = table(spark, "source_labels", [{"datasource": "X", "short_label": "x"}])
    assert_rows(
        completeness.source_summary(edges, nodes, labels_df),
        [("X", "x", 4, 4, 1), ("Y", None, 3, 3, 2), ("Z", None, 3, 4, 3)],
    )


def test_edge_completeness(edges):
    assert_rows(
        completeness.edge_completeness(edges, ["date"]),
        [("X", 4, 0.75, 1), ("Y", 3, 1.0, 2), ("Z", 3, 1.0, 3)],
    )


def test_baseline_cohort_ignores_filters_and_empty_cohorts_are_retained(nodes):
    nodes_with_degree = nodes.withColumn("degree", F.col("len_sources"))
    assert_rows(
        completeness.node_completeness_by_degree(
            nodes_with_degree, ["sources"], [2, 9], {"person": "c"}
        ),
        [(0, "sources", 7, 6 / 7), (2, "sources", 1, 1.0), (9, "sources", 0, None)],
    )


def test_completeness_defaults_to_all_columns_and_treats_nan_as_missing(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 0.5D), (1, double('nan')) AS nodes(degree, height)"
    )
    assert_rows(
        completeness.node_completeness_by_degree(df, thresholds=[]),
        [(0, "degree", 2, 1.0), (0, "height", 2, 0.5)],
    )


def test_duplicate_candidates(edges):
    cross_layer_group = ("07-03-1850", "a", "b", 3, 2, ["X", "X", "Y"])
    within_layer_group = ("02-01-1860", "c", "d", 2, 1, ["Z", "Z"])
    assert_rows(duplicates.duplicate_candidates(edges), [cross_layer_group])
    assert_rows(
        duplicates.duplicate_candidates(edges, within_layer=True),
        [cross_layer_group, within_layer_group],
    )
    assert_rows(
        duplicates.duplicate_candidates(edges, YEAR, compare=["evt"]),
        [("1851", "a", "b", 2, 2, ["Y", "Z"], ["e4", "e5"])],
    )


def test_compared_column_names_are_pluralized(edges):
    candidates_df = duplicates.duplicate_candidates(edges, compare=["evt", "fonds"])
    assert candidates_df.columns[-3:] == ["datasources", "evts", "fonds"]


def test_duplicate_pairs(edges):
    assert_rows(
        duplicates.duplicate_source_pairs(edges, [DAY]),
        [(DAY, "X", "X", 1, 3), (DAY, "X", "Y", 2, 3)],
    )
    assert_rows(
        duplicates.duplicate_source_pairs(edges, [DAY], within_layer=True),
        [(DAY, "X", "X", 1, 4), (DAY, "X", "Y", 2, 4), (DAY, "Z", "Z", 1, 4)],
    )
    assert_rows(duplicates.duplicate_pair_total(edges), [(DAY, 1, 3), (YEAR, 1, 1)])


def test_shared_letters(edges):
    diagonal = [("X", "X", 4, 4), ("Y", "Y", 3, 3), ("Z", "Z", 3, 3)]
    off_diagonal = [("X", "Y", 1, 2), ("X", "Z", 1, 1), ("Y", "Z", 1, 1)]
    assert_rows(edge_overlap.shared_letters(edges), diagonal + off_diagonal)
    assert_rows(edge_overlap.shared_letters_total(edges), [(3, 4)])


def test_pivot_matrix_of_shared_pairs(edges):
    edges = edges.replace("Y", "Y. `y`", [LAYER])
    weights_df = edge_overlap.shared_pairs(edges)
    order = layer_order(edges, LAYER)
    pivoted_df = edge_overlap.pivot_matrix(
        edge_overlap.overlap_matrix(weights_df, order)
    )
    assert pivoted_df.columns == ["row_position", "row_label", "X", "Y. `y`", "Z"]
    assert pivoted_df.collect() == [
        (1, "X", 3, None, None),
        (2, "Y. `y`", 1, 2, None),
        (3, "Z", 1, 1, 2),
    ]


def test_layer_sizes_and_jaccard(nodes):
    expected_sizes = [("W", 1, 1), ("X", 4, 1), ("Y", 3, 0), ("Z", 4, 0)]
    assert_rows(node_overlap.layer_sizes(nodes), expected_sizes)
    assert_rows(
        node_overlap.layer_jaccard(nodes).select(
            "layer_a", "layer_b", "weight", "similarity"
        ),
        [("X", "Y", 2, 0.4), ("X", "Z", 3, 0.6), ("Y", "Z", 3, 0.75)],
    )


def test_degrees(edges):
    assert network.multilayer_edges(edges).count() == 7
    assert_rows(
        network.multi_layer_nodes(edges).select("node"),
        [("a",), ("b",), ("c",), ("d",)],
    )
    assert_rows(
        network.node_degrees(edges).select("node", "degree", "weighted_degree"),
        [("a", 6, 8), ("b", 4, 6), ("c", 2, 3), ("d", 2, 3)],
    )


def test_degree_distribution_filters_nodes_without_changing_degrees(edges, nodes):
    assert_rows(
        network.degree_distribution(edges, only(nodes, "a", "c")),
        [(6, 1, 1), (2, 1, 1)],
    )
    assert_rows(network.degree_distribution(edges, only(nodes)), [])


def test_neighbourhood_growth(edges):
    senders = {"a": (3, 3, 1.5), "b": (1, 1, 1.0), "c": (1, 1, 1.0)}
    receivers = {"a": (1, 1, 1.0), "b": (3, 1, 1.0), "c": (1, 1, 1.0), "d": (2, 2, 2.0)}
    assert_rows(
        growth.neighbourhood_growth(edges),
        [(actor, "sender", *metrics) for actor, metrics in senders.items()]
        + [(actor, "receiver", *metrics) for actor, metrics in receivers.items()],
    )


def test_cumulative_growth_for_cohort(edges, nodes):
    cohort = Cohort(members=only(nodes, "a"), roles=[network.SENDER])
    assert_rows(
        growth.cumulative_growth(edges, cohort).drop("actor", "type"),
        [(1, "X", 2, 1.0), (2, "Y", 3, 1.5), (3, "Z", 3, 1.5)],
    )
    assert_rows(growth.neighbourhood_growth(edges, Cohort(members=only(nodes))), [])


def test_layer_column_is_configurable(edges):
    renamed_df = edges.withColumnRenamed(LAYER, "shelf")
    for analysis in (
        network.multi_layer_summary,
        edge_overlap.shared_letters,
        growth.cumulative_growth,
        duplicates.duplicate_candidates,
    ):
        assert_rows(analysis(renamed_df, layer="shelf"), analysis(edges))


def test_weight_is_used_for_aggregated_edges_and_ignored_for_raw_letters(edges):
    aggregated_df = network.multilayer_edges(edges)
    weighted_df = edges.withColumn("weight", F.lit(20))
    for analysis in (network.node_degrees, network.node_profiles):
        expected = analysis(edges).collect()
        assert_rows(analysis(aggregated_df), expected)
        assert_rows(analysis(weighted_df), expected)
