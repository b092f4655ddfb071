"""Property-based tests for invariants that the analyses must satisfy on any set of letters."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from letterweave.operators import (
    cleaning,
    completeness,
    contribution,
    duplicates,
    growth,
)
from tests.builders import letter, table
from tests.compare import assert_rows

ACTORS = st.sampled_from(["a", "b", "c", "d", "", None])
LETTERS = st.lists(
    st.builds(
        letter,
        evt=st.sampled_from("12345678"),
        source=ACTORS,
        target=ACTORS,
        layer=st.sampled_from("UVWXYZ"),
        date=st.sampled_from(
            ["1850-03-07", "7.3.1850", "1850", "[1850]", "1850-55", "", None]
        ),
    ),
    min_size=40,
    max_size=80,
)


def make_edges_df(spark, letters):
    return cleaning.normalize_dates(table(spark, "letter_edges", letters))


@given(LETTERS)
def test_duplicate_counts_by_source_pair_sum_to_total(spark, letters):
    edges = make_edges_df(spark, letters)
    pair_counts = Counter()
    for row in duplicates.duplicate_source_pairs(edges).collect():
        pair_counts[row.date_type] += row.pairs
    assert pair_counts == dict(
        duplicates.duplicate_pair_total(edges).drop("n_groups").collect()
    )


@given(LETTERS)
def test_cumulative_growth_is_monotonic_and_ends_at_full_neighbourhood(spark, letters):
    edges = make_edges_df(spark, letters)
    curves = defaultdict(list)
    for row in sorted(growth.cumulative_growth(edges).drop("datasource").collect()):
        curves[row.actor, row.type].append(row)
    for curve in curves.values():
        assert [row.prop for row in curve] == sorted(row.prop for row in curve)
        assert curve[0].prop == 1
    assert_rows(
        growth.neighbourhood_growth(edges), [curve[-1] for curve in curves.values()]
    )


@given(LETTERS)
def test_date_type_shares_sum_to_one_per_layer(spark, letters):
    shares = Counter()
    for row in completeness.date_precision_profile(
        make_edges_df(spark, letters)
    ).collect():
        shares[row.datasource] += row.share_of_all
    assert shares == pytest.approx({row["datasource"]: 1 for row in letters})


@given(LETTERS)
def test_source_order_matches_sequential_greedy_set_cover(spark, letters):
    uncovered = {row["datasource"]: set() for row in letters}
    for row in letters:
        if None not in (row["source"], row["target"]):
            uncovered[row["datasource"]].add((row["source"], row["target"]))
    expected = []
    while uncovered:
        best_layer = min(uncovered, key=lambda layer: (-len(uncovered[layer]), layer))
        new_pairs = uncovered.pop(best_layer)
        uncovered = {layer: pairs - new_pairs for layer, pairs in uncovered.items()}
        expected.append((best_layer, len(expected) + 1, len(new_pairs)))
    source_order = contribution.greedy_source_order(
        table(spark, "letter_edges", letters)
    )
    assert_rows(source_order.select("datasource", "step", "new_pairs"), expected)


@given(LETTERS)
def test_duplicate_candidates_are_invariant_to_row_order_and_partitioning(
    spark, letters
):
    def find_candidates(edges):
        return duplicates.duplicate_candidates(
            edges, compare=["evt"], within_layer=True
        )

    repartitioned = make_edges_df(spark, letters[::-1]).repartition(5)
    assert_rows(
        find_candidates(repartitioned), find_candidates(make_edges_df(spark, letters))
    )
