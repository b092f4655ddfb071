"""Compare sketch estimates with exact counts, using enough actors to saturate the sketches."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from letterweave.operators import sketches
from tests.builders import make_letters, table
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def letters():
    rng = random.Random(2)
    links = [(f"a{int(rng.paretovariate(0.2))}", f"a{i}", "X") for i in range(150_000)]
    links += [(f"a{i}", f"a{i // 2}", "Y") for i in range(100_000, 190_000)]
    links += [
        ("", None, "odd"),
        (None, "", "odd"),
        ("a1", "a1", "odd"),
        (None, None, "nobody"),
    ]
    return make_letters(links)


@pytest.fixture(scope="module")
def edges(spark, letters, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sketches") / "edges")
    table(spark, "letter_edges", letters).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def degrees(letters):
    degrees_by_layer = defaultdict(Counter)
    for row in letters:
        degrees_by_layer[row["datasource"]].update(
            row[endpoint]
            for endpoint in ("source", "target")
            if row[endpoint] is not None
        )
    return degrees_by_layer


def test_approx_source_counts_are_within_tolerance(edges, letters):
    rows = sketches.approx_source_counts(edges).collect()
    assert {row.datasource for row in rows} == {"X", "Y", "odd", "nobody", None}
    for row in rows:
        source_letters = [
            letter
            for letter in letters
            if row.datasource in (None, letter["datasource"])
        ]
        pairs = {(letter["source"], letter["target"]) for letter in source_letters}
        actors = {actor for pair in pairs for actor in pair} - {None}
        assert row.n_rows == len(source_letters)
        assert row[2:] == pytest.approx(
            (len(source_letters), len(actors), len(pairs)), rel=0.05
        )


def test_approx_layer_overlap_is_within_tolerance(edges, degrees):
    rows = sketches.approx_layer_overlap(sketches.actor_sketches(edges)).collect()
    assert sorted(row[:2] for row in rows) == [("X", "Y"), ("X", "odd"), ("Y", "odd")]
    for row in rows:
        a = degrees[row.layer_a].keys()
        b = degrees[row.layer_b].keys()
        assert abs(row.shared_actors - len(a & b)) <= 0.03 * (len(a) * len(b)) ** 0.5
        assert row.similarity == pytest.approx(len(a & b) / len(a | b), abs=0.02)


def test_sketches_from_separate_batches_can_be_merged(spark):
    links = [("a", "b", "X"), ("b", "c", "Y"), ("c", "d", "X")]
    edges = table(spark, "letter_edges", make_letters(links))
    is_late = F.col("evt") == "e2"
    sketches_df = sketches.actor_sketches(edges.filter(~is_late)).union(
        sketches.actor_sketches(edges.filter(is_late))
    )
    assert_rows(sketches.approx_layer_overlap(sketches_df), [("X", "Y", 2, 0.5)])


def test_approx_degree_quantiles_are_within_tolerance(edges, degrees):
    rows = sketches.approx_degree_quantiles(edges).collect()
    assert len(rows) == 3 * len(sketches.PERCENTILES)
    for row in rows:
        sorted_degrees = sorted(degrees[row.datasource].values())
        min_rank = bisect_left(sorted_degrees, row.degree) + 1
        max_rank = bisect_right(sorted_degrees, row.degree)
        tolerance = 0.005 * len(sorted_degrees) + 1
        assert row.actors == len(sorted_degrees) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_degrees) * row.percentile / 100
            <= max_rank + tolerance
        )
