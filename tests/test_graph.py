"""Tests comparing the graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from letterweave.graph import (
    adjacency,
    betweenness,
    communities,
    components,
    cores,
    distances,
    pagerank,
    reach,
    similarity,
)
from letterweave.graph.links import to_bidirectional_arcs, build_network
from letterweave.sources import folders
from letterweave.sources.scratch import ScratchDir
from tests import brute_force
from tests.builders import make_letters, read_rows, table
from tests.compare import assert_rows


def make_mixed_topology_edges() -> list[dict]:
    """Build a hub, clique, grid and directed cycle, plus random, self-loop and null-ended edges."""
    rng = random.Random(3)
    links = [("hub", f"n{i}") for i in range(0, 70, 2)]
    links += [(f"n{rng.randrange(70)}", f"n{rng.randrange(70)}") for _ in range(90)]
    links += [*combinations([f"k{i}" for i in range(7)], 2), ("k0", ""), ("", "n1")]
    links += [(f"g{i}", f"g{i + 4}") for i in range(12)] + [("g0", "hub")]
    links += [(f"g{i}", f"g{i + 1}") for i in range(15) if i % 4 != 3]
    links += [(f"r{i}", f"r{(i + 1) % 7}") for i in range(7)] + [("tail", "r0")]
    links += [
        ("self", "self"),
        ("hub", "hub"),
        ("alone", None),
        (None, "n3"),
        (None, None),
    ]
    return make_letters(
        (*link, rng.choice("XXY")) for link in links + rng.choices(links, k=60)
    )


LETTERS = make_mixed_topology_edges()
GRAPH = brute_force.build_adjacency_list(LETTERS)


@pytest.fixture(scope="module")
def edges(spark):
    return table(spark, "letter_edges", LETTERS)


@pytest.fixture
def sharded_hubs(monkeypatch):
    """Force the large-graph code path and shard every vertex with more than a few arcs."""
    monkeypatch.setattr(adjacency, "SHARD_ARCS", 5)
    monkeypatch.setattr(adjacency, "SMALL_GRAPH_ARCS", 0)


@pytest.fixture
def written(monkeypatch):
    """Record every intermediate table written during the test."""
    saved_tables, original_save = [], ScratchDir.save

    def save_and_record(*args, **metrics):
        saved_tables.append(original_save(*args, **metrics))
        return saved_tables[-1]

    monkeypatch.setattr(ScratchDir, "save", save_and_record)
    return saved_tables


def test_connected_components_with_salted_hub(edges, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("letterweave.operators.shuffles.SALT_ROWS", 5)
    assert_rows(components.connected_components(edges), brute_force.components(GRAPH))


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    iterations = []
    original_moves = components._moves
    monkeypatch.setattr(
        components, "_moves", lambda df: iterations.append(df) or original_moves(df)
    )
    letters = LETTERS + make_letters((f"c{i}", f"c{i + 1}") for i in range(1_000))
    assert_rows(
        components.connected_components(table(spark, "letter_edges", letters)),
        brute_force.components(brute_force.build_adjacency_list(letters)),
    )
    assert len(iterations) <= 10


def test_hash_collisions_do_not_merge_vertices(edges):
    network = build_network(
        edges, digest=lambda *cols: F.pmod(F.xxhash64(*cols), F.lit(700))
    )
    node_by_id = {row.id: row.node for row in network.vertices.collect()}
    links = make_letters(
        (node_by_id[row.src], node_by_id[row.dst]) for row in network.links.collect()
    )
    assert sorted(node_by_id.values()) == sorted(GRAPH)
    assert brute_force.build_adjacency_list(links) == {
        n: nbrs for n, nbrs in GRAPH.items() if nbrs
    }


def test_hub_arcs_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(adjacency, "SHARD_ARCS", 100)
    letters = LETTERS + make_letters(("hub", f"leaf{i}") for i in range(3_000))
    graph = brute_force.build_adjacency_list(letters)
    network = build_network(table(spark, "letter_edges", letters))
    with adjacency.adjacency_of(
        to_bidirectional_arcs(network.links), 2 * network.n_links
    ) as adj:
        max_shard_size = (
            adj.arcs.groupBy("id", "shard").count().agg(F.max("count")).first()[0]
        )
        message_counts = adj.send(network.vertices).groupBy("node").count()
        assert_rows(
            message_counts, [(node, len(nbrs)) for node, nbrs in graph.items() if nbrs]
        )
    assert max_shard_size < len(graph["hub"]) / 20


def test_message_passing_does_not_shuffle_arcs(edges, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    network = build_network(edges)
    with adjacency.adjacency_of(to_bidirectional_arcs(network.links), 10**6) as adj:
        messages = adj.send(network.vertices)
        plan = messages._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_hop_distances(spark, edges, sharded_hubs):
    seeds = table(
        spark, "actor_lists", [{"list_name": "l", "person": p} for p in ("hub", "none")]
    )
    combined_distances = brute_force.shortest_paths(GRAPH, "hub")[0]
    layer_distances = [
        brute_force.shortest_paths(
            brute_force.build_adjacency_list(LETTERS, layer), "hub"
        )[0]
        for layer in "XY"
    ]
    expected = [
        (
            "l",
            node,
            hops,
            min((d[node] for d in layer_distances if node in d), default=None),
        )
        for node, hops in combined_distances.items()
    ]
    assert_rows(distances.hop_distances(edges, seeds), expected)


@pytest.mark.parametrize("share", [0.0, 0.99])
def test_core_numbers(edges, sharded_hubs, monkeypatch, written, share):
    monkeypatch.setattr(cores, "FULL_SWEEP_SHARE", share)
    monkeypatch.setattr(cores, "PATCH_SHARE", share)
    expected = [
        (node, len(GRAPH[node]), core)
        for node, core in brute_force.core_numbers(GRAPH).items()
    ]
    assert_rows(cores.core_numbers(edges), expected)
    rows_per_iteration = [
        saved.count for saved in written if "changed" in saved.metrics
    ]
    assert (rows_per_iteration[-1] < rows_per_iteration[0]) == (share > 0)
    assert sum(folders.exists(edges.sparkSession, saved.path) for saved in written) == 1


@pytest.mark.parametrize("share", [0.0, 0.99])
def test_core_estimates_are_never_broadcast(spark, monkeypatch, moved, share):
    monkeypatch.setattr(adjacency, "SMALL_GRAPH_ARCS", 0)
    monkeypatch.setattr(cores, "FULL_SWEEP_SHARE", share)
    monkeypatch.setattr(cores, "PATCH_SHARE", share)
    edges = table(spark, "letter_edges", make_letters(["ab", "bc", "ca", "cd", "de"]))
    expected = [("a", 2, 2), ("b", 2, 2), ("c", 3, 2), ("d", 2, 1), ("e", 1, 1)]
    assert_rows(cores.core_numbers(edges), expected)
    assert moved["broadcast"] == 0


def test_pagerank(edges, sharded_hubs):
    scores = dict(pagerank.actor_pagerank(edges).collect())
    assert scores == pytest.approx(brute_force.pagerank(LETTERS), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_pagerank_on_sample_data(spark, medium_data):
    letters = read_rows(medium_data, "letter_edges")
    scores = dict(
        pagerank.actor_pagerank(table(spark, "letter_edges", letters)).collect()
    )
    assert scores == pytest.approx(brute_force.pagerank(letters), rel=1e-3)


def test_isolated_vertices_have_uniform_pagerank_and_zero_betweenness_and_core_number(
    spark,
):
    edges = table(spark, "letter_edges", make_letters([("a", None), (None, "b")]))
    assert_rows(pagerank.actor_pagerank(edges), [("a", 0.5), ("b", 0.5)])
    assert_rows(betweenness.broker_betweenness(edges), [("a", 1, 0.0), ("b", 1, 0.0)])
    assert_rows(cores.core_numbers(edges), [("a", 0, 0), ("b", 0, 0)])


@pytest.mark.parametrize("hub_degree", [6, 1_000])
def test_betweenness(edges, sharded_hubs, monkeypatch, hub_degree):
    monkeypatch.setattr(betweenness, "MIN_HUB_DEGREE", hub_degree)
    exact = brute_force.betweenness(GRAPH)
    estimates = dict(betweenness.broker_betweenness(edges).drop("n_layers").collect())
    assert estimates.keys() == exact.keys()
    for node, value in exact.items():
        five_std_errors = 5 * (value * (1 - value) / betweenness.PAIRS) ** 0.5
        assert abs(estimates[node] - value) <= (
            five_std_errors + 0.001 if value else 0
        ), node


def test_two_hub_betweenness_intermediate_size_is_linear_in_links_and_pairs(
    spark, written
):
    links = [(hub, f"{hub}{i}") for hub in "AB" for i in range(150)]
    links += [(f"{hub}{i}", f"{hub}{i + 1}") for hub in "AB" for i in range(0, 150, 2)]
    letters = make_letters(
        links + [(hub, f"bridge{i}") for hub in "AB" for i in range(4)]
    )
    estimates = betweenness.broker_betweenness(
        table(spark, "letter_edges", letters)
    ).collect()
    exact = brute_force.betweenness(brute_force.build_adjacency_list(letters))
    for node, _, estimate in estimates:
        assert abs(estimate - exact[node]) <= 0.02 + exact[node] / 10
    assert max(saved.count for saved in written) <= 4 * (
        len(letters) + betweenness.PAIRS
    )


def test_pairs_are_sampled_from_all_vertices(edges):
    network = build_network(edges)
    ids = sorted(row.id for row in network.vertices.collect())
    sampled = betweenness._sample_vertex_pairs(network, 5).collect()
    assert max(row.id for row in sampled) > ids[len(ids) // 2]


def test_two_hop_reach(spark, medium_data, sharded_hubs):
    letters = read_rows(medium_data, "letter_edges") + LETTERS
    graph = brute_force.build_adjacency_list(letters)
    layer_names = {row["datasource"] for row in letters}
    layers = [brute_force.build_adjacency_list(letters, name) for name in layer_names]
    rows = reach.approx_two_hop_growth(table(spark, "letter_edges", letters)).collect()
    assert {row.node: row.neighbours for row in rows} == {
        n: len(nbrs) for n, nbrs in graph.items()
    }
    for row in rows:
        max_layer_reach = max(
            brute_force.count_two_hop_neighbours(layer, row.node) for layer in layers
        )
        assert row.reach == pytest.approx(
            brute_force.count_two_hop_neighbours(graph, row.node), rel=0.1
        )
        assert row.single_layer_reach == pytest.approx(max_layer_reach, rel=0.1)


@pytest.mark.parametrize("most_sorted", [1_000, 8])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(similarity, "MAX_SORTED_NEIGHBOURS", most_sorted)
    rng = random.Random(5)
    nbrs_by_actor = {
        f"a{i}": rng.sample(range(14), rng.randint(3, 12)) for i in range(80)
    }
    letters = LETTERS + make_letters(
        (a, f"b{b}") for a, nbrs in nbrs_by_actor.items() for b in nbrs
    )
    graph = {
        n: nbrs
        for n, nbrs in brute_force.build_adjacency_list(letters).items()
        if len(nbrs) >= 5
    }
    overlaps = (
        (a, b, len(graph[a] & graph[b]), len(graph[a] | graph[b]))
        for a, b in combinations(sorted(graph), 2)
    )
    expected = [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if 5 * shared >= 3 * union
    ]
    assert len(expected) > 100
    assert_rows(
        similarity.similar_actor_pairs(table(spark, "letter_edges", letters)), expected
    )


def test_planted_communities_are_recovered(spark):
    cliques = {name: [f"{name}{i}" for i in range(6)] for name in "abc"}
    links = [
        (*pair, name) for name in cliques for pair in combinations(cliques[name], 2)
    ]
    links = links * 3 + [("a0", "b0", "a"), ("b1", "c1", "c"), ("alone", None, "c")]
    detected = communities.correspondence_communities(
        table(spark, "letter_edges", make_letters(links))
    )
    expected = {
        "a": ("a0", 6, ["a"], 1, "a", 1.0),
        "b": ("b0", 6, ["a", "b", "c"], 3, "b", 90 / 92),
        "c": ("c0", 6, ["c"], 1, "c", 1.0),
    }
    rows = [
        (member, *expected[name])
        for name, members in cliques.items()
        for member in members
    ]
    assert_rows(detected, [*rows, ("alone", "alone", 1, ["c"], 1, "c", 1.0)])


def test_high_weight_edge_does_not_split_clique_communities(spark):
    cliques = [
        (f"{name}{a}", f"{name}{b}")
        for name in "abc"
        for a, b in combinations(range(6), 2)
    ]
    letters = make_letters(cliques + [("x", "y")] * 100_000)
    detected = communities.correspondence_communities(
        table(spark, "letter_edges", letters)
    )
    assert {row.community for row in detected.collect()} == {"a0", "b0", "c0", "x"}


def test_communities_have_high_modularity_on_sample_data(spark, medium_data):
    letters = read_rows(medium_data, "letter_edges")
    detected = communities.correspondence_communities(
        table(spark, "letter_edges", letters)
    )
    assert (
        brute_force.modularity(
            letters, dict(detected.select("node", "community").collect())
        )
        > 0.6
    )
