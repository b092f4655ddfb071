import numpy as np
import pyarrow as pa
import pytest

from letterweave.llm import top_k
from tests.compare import assert_rows
from tests.llm.corpora import create_local_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<bigint>"


def brute_force_top_k(rows, every, k):
    matches = []
    for query_id, query in rows[::every]:
        scores = [
            (-np.dot(query, vector).item(), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("element", ["bigint", "double"])
def test_matches_brute_force_with_multiple_bands_and_blocks(
    spark, as_if_large, element
):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 12)) * rng.lognormal(2, 1, (900, 1))).round()
    vectors[::3] = vectors[0]
    vectors[20] = 0
    rows = list(
        enumerate(
            (vectors.astype(int) if element == "bigint" else vectors / 8).tolist()
        )
    )
    df = with_conflicting_columns(
        create_local_df(spark, rows, f"vec_id long, embedding array<{element}>")
    )
    matches_df = top_k.top_inner_products(
        df.filter("vec_id % 20 = 0"), df, k=5, band_values=3_600, query_block_rows=16
    )
    assert_rows(matches_df, brute_force_top_k(rows, every=20, k=5))


def test_edge_case_rows_have_defined_scores(spark):
    rows = [
        (1, [2, 2**40]),
        (1, [2, 2**40]),
        (2, [3]),
        (3, []),
        (4, [0, 2**40]),
        (None, [9, 9]),
    ]
    df = create_local_df(spark, [*rows, (2, [3]), (5, [1, -(2**22)])], VECTORS_SCHEMA)
    expected = [(4, 2**63 - 1), (2, 6), (2, 6), (3, 0), (5, 2 - 2**62)]
    matches_df = top_k.top_inner_products(df.filter("vec_id = 1"), df)
    assert_rows(
        matches_df, [(1, rank, *match) for rank, match in enumerate(expected, 1)]
    )
    assert top_k.top_inner_products(df.filter("vec_id = 9"), df).count() == 0


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 32)) * 0.8 ** np.arange(32)
    band = pa.table(
        {
            "id": range(20_000),
            "vector": list(vectors),
            "norm": np.linalg.norm(vectors, axis=1),
        }
    )
    queries = band.slice(0, 50).append_column("floor", [np.full(50, -np.inf)])
    batch_sizes = []
    exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: batch_sizes.append(len(args[0])) or exact_scores(*args),
    )
    matches = top_k.search_band(queries, band, top_k.Rotation(np.eye(32), 6), k=3)
    assert len(matches) == 150 and sum(batch_sizes) < 0.05 * 50 * 20_000
