import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from letterweave.llm import heavy_light
from letterweave.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.compare import assert_rows
from tests.llm.corpora import (
    apply_random_edits,
    create_local_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_jaccard_clusters(rows, width, threshold):
    def build_shingles(words):
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [build_shingles((text or "").lower().split()) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        (
            rows[n][0],
            len(shingle_sets[n]),
            min(rows[member][0] for member in clusters[n]),
            degrees[n],
        )
        for n in range(len(rows))
    ]


def make_skewed_corpus():
    """Build a skewed corpus for near-duplicate detection.

    It includes exact duplicates, a large near-duplicate cluster, a chain of overlapping texts,
    texts with a shared passage and many very short texts.
    """
    rng = random.Random(3)
    chain_words = generate_text(4, 200).split()
    texts = [generate_text(1, 40)] * 100
    texts += [apply_random_edits(generate_text(2, 90), n, n % 4) for n in range(200)]
    texts += [" ".join(chain_words[n : n + 60]) for n in range(0, 120, 4)]
    texts += [f"{generate_text(5, 50)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(100)]
    texts += [generate_text(200 + n, 80) for n in range(30)]
    rng.shuffle(texts)
    return [*enumerate(texts), (7, generate_text(2, 90)), (7, generate_text(6, 300))]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(5, 0.8, 0), (2, 0.5, 1_000), (1, 0.3, 3), (3, 1.0, None)],
)
def test_matches_brute_force_for_any_heavy_light_boundary(
    spark, width, threshold, boundary
):
    rows = make_skewed_corpus()
    components_df = jaccard_components(
        create_local_df(spark, rows), width, threshold, boundary
    )
    assert_rows(components_df, brute_force_jaccard_clusters(rows, width, threshold))


def test_salting_and_sharding_preserve_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("letterweave.llm.jaccard_join.TASK_SHINGLES", 1_000)
    monkeypatch.setattr(heavy_light, "SLOT_SHINGLES", 40)
    rows = make_skewed_corpus()
    components_df = jaccard_components(
        with_conflicting_columns(create_local_df(spark, rows)), 3, 0.9
    )
    assert_rows(components_df, brute_force_jaccard_clusters(rows, 3, 0.9))


@pytest.mark.parametrize(("commonest", "boundary"), [(2, 3), (900, 5)])
def test_enumerates_subsets_only_when_cheaper_than_scanning(spark, commonest, boundary):
    frequencies = F.lit([[2, 9], [2, 2, 7], [2, 2, 2, 2, commonest], [500] * 40])
    prefix = F.transform("counts", lambda count: F.struct(count.alias("frequency")))
    sets_df = spark.range(1).select(F.explode(frequencies).alias("counts"))
    assert (
        heavy_light.cheapest_boundary(sets_df.withColumn("prefix", prefix)) == boundary
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (9, text.upper()),
    ]
    rows += [
        (None, other_text),
        (4, other_text),
        (6, None),
        (7, ""),
        (5, generate_text(3, 50)),
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), [rows[1], rows[4], *rows[6:]])
