from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from letterweave.llm import jobs, mixing
from tests.llm.corpora import create_local_df, with_conflicting_columns

DOCS = "doc_id long, source string, tokens long"
WEIGHTS = "source string, weight double"


def allocate_capped_quotas(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: Fraction(remaining * weights[s], uncapped_weight)
            for s in sizes
            if s not in capped
        }
        over_cap = {source for source in targets if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    by_source = defaultdict(list)
    for row in jobs.source_mix(spark, corpus).collect():
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in names}
    targets = allocate_capped_quotas(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    )

    documents = jobs.table(spark, corpus, "documents").collect()
    word_counts = {
        row.doc_id: len((row.text or "").encode().split()) for row in documents
    }
    assert word_counts == {
        row.doc_id: row.size for rows in by_source.values() for row in rows
    }
    for name, rows in by_source.items():
        assert {row.source_size for row in rows} == {sizes[name]}
        assert rows[0].target == pytest.approx(float(targets[name]))
        deviation = abs(sum(row.taken for row in rows) - targets[name])
        assert deviation <= max(row.size for row in rows) / 2 + 0.5
        assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_skewed_source_samples_are_exact_and_nested_across_budgets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("letterweave.operators.shuffles.SALT_ROWS", 2_000)
    source = F.when(F.col("id") % 4 > 0, "hot").otherwise("cold").alias("source")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), source)
    weights = create_local_df(spark, [("hot", 3.0), ("cold", 2.0)], WEIGHTS)

    def collect_sample(df, fraction):
        return Counter(
            mixing.mix_sources(
                df, mixing.MixConfig(weights, F.lit(1), fraction)
            ).collect()
        )

    small_sample = collect_sample(docs, 0.25)
    large_sample = collect_sample(docs.repartition(3), 1.0)
    assert Counter(row.source for row in small_sample.elements()) == {
        "hot": 3_000,
        "cold": 2_000,
    }
    assert Counter(row.source for row in large_sample.elements()) == {
        "hot": 12_000,
        "cold": 8_000,
    }
    assert small_sample <= large_sample


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (None, None, None),
        (2, "unlisted", 90),
        (3, "blank", 0),
    ]
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCS))
    weights = create_local_df(
        spark, [(None, 1.0), ("blank", 1.0), ("absent", 1.0)], WEIGHTS
    )
    mixed_df = mixing.mix_sources(docs, mixing.MixConfig(weights, size=F.col("tokens")))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 3}
