import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from letterweave.llm import class_models, jobs, toxicity
from letterweave.llm.kneser_ney import DISCOUNT, ORDER, TextNgrams
from letterweave.sources.scratch import ScratchDir
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import create_local_df, generate_text, with_conflicting_columns


def text(seed: int, toxic_phrase: str = "") -> str:
    """Generate synthetic text; "grubx" with any suffix is a placeholder for a toxic word."""
    return f"{generate_text(seed, 30)} {toxic_phrase} {generate_text(1_000 + seed, 30)}"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(n, text(n, "grubx" * (n % 5 == 0)), int(n % 5 == 0)) for n in range(300)]
    rows += [(n, text(0, "grubx"), 1) for n in range(300, 450)] + [
        (None, "x", 1),
        (451, None, 1),
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, toxic int")
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit_toxicity(examples, examples)


def test_class_model_probabilities_sum_to_one_for_any_context(model):
    for context in TextNgrams(pa.array(["kalo grubx ééééézz"])).ngrams >> 8:
        totals = model.classes.probabilities((context << 8) + np.arange(256)).sum(
            axis=1
        )
        assert totals == pytest.approx([1, 1])


def test_drops_unseen_toxic_inflections_and_keeps_clean_texts(spark, model):
    clean = [
        (1, text(500)),
        (1, text(500)),
        (None, text(0)),
        (2, None),
        (3, "?!"),
        (4, "слово"),
    ]
    toxic = [(5, text(501, "Grubx!")), (6, text(502, "grubxes, grubxing"))]
    toxic += [(7, generate_text(503, 20_000) + " grubx" * 500)]
    docs = with_conflicting_columns(create_local_df(spark, clean + toxic))
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean)


def reference_kneser_ney(train_texts: list[str], texts: list[str]) -> list[float]:
    """Compute per-byte log-likelihoods directly from the interpolated Kneser-Ney definition."""

    def extract_ngrams(text: str) -> list[str]:
        words = ["^" * (ORDER - 1) + word + " " for word in text.split()]
        return [
            word[n : n + ORDER] for word in words for n in range(len(word) - ORDER + 1)
        ]

    levels, counts = [], Counter(extract_ngrams(" ".join(train_texts)))
    for _ in range(ORDER):
        totals = Counter(ngram[:-1] for ngram in counts.elements())
        levels.insert(0, (counts, totals, Counter(ngram[:-1] for ngram in counts)))
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram: str) -> float:
        prob = 1 / 256
        for order, (counts, totals, distinct_counts) in enumerate(levels, 1):
            suffix, context = ngram[-order:], ngram[-order:-1]
            if totals[context]:
                discounted_count = max(counts[suffix] - DISCOUNT, 0)
                prob = (
                    discounted_count + DISCOUNT * distinct_counts[context] * prob
                ) / totals[context]
        return prob

    return [
        np.mean([math.log(probability(ngram)) for ngram in extract_ngrams(text)])
        for text in texts
    ]


def generate_random_words(
    seed: int, n_words: int, alphabet: str = ascii_lowercase
) -> str:
    """Generate random words so that nearly all of their n-grams are rare."""
    choices = random.Random(seed).choices
    return " ".join("".join(choices(alphabet, k=11)) for _ in range(n_words))


def test_large_model_retains_rare_ngrams(spark):
    train_texts = [generate_random_words(n, 1_000) for n in range(30)]
    assert len(TextNgrams(pa.array(train_texts)).ngrams) > 250_000
    rows = [(n, doc_text, 0) for n, doc_text in enumerate(train_texts)]
    labelled_df = create_local_df(spark, rows, "doc_id long, text string, toxic int")
    texts = [
        train_texts[0],
        train_texts[0],
        train_texts[1][:11],
        generate_random_words(99, 20),
    ]
    large_model = toxicity.fit_toxicity(labelled_df, labelled_df)
    scored_df = toxicity.score_toxicity(
        create_local_df(spark, list(enumerate(texts))), large_model
    )
    actual = [row.toxicity.ordinary for row in sorted(scored_df.collect())]
    assert actual == pytest.approx(reference_kneser_ney(train_texts, texts))


def test_training_deduplicates_identical_texts_but_not_shared_passages(spark):
    train_texts = [
        f"{generate_random_words(100 + n % 4, 50)} {generate_random_words(n, 30)}"
        for n in range(20)
    ]
    rows = [
        (n, doc_text, 0) for n, doc_text in enumerate(train_texts + train_texts[:5])
    ]
    labelled_df = create_local_df(spark, rows, "doc_id long, text string, toxic int")
    scored_df = toxicity.score_toxicity(
        labelled_df, toxicity.fit_toxicity(labelled_df, labelled_df)
    )
    actual = [row.toxicity.ordinary for row in sorted(scored_df.collect())]
    assert actual == pytest.approx(
        reference_kneser_ney(train_texts, train_texts + train_texts[:5])
    )


def test_scores_each_fold_with_out_of_fold_counts(spark):
    texts = [generate_random_words(n, 200, "abcde") for n in range(4)]
    scratch = ScratchDir(spark, "folds")
    train_df = create_local_df(
        spark, [(texts[n], 2 * n) for n in range(3)], "text string, cell int"
    )
    query_df = create_local_df(
        spark, [(n, n, texts[n]) for n in range(4)], "key int, fold int, text string"
    )
    scored = class_models.ClassModels.fit(train_df, scratch).log_likelihoods(
        query_df, scratch
    )
    expected = [
        reference_kneser_ney(texts[:n] + texts[n + 1 : 3], [texts[n]])[0]
        for n in range(4)
    ]
    assert [row.ordinary for row in sorted(scored.rows.collect())] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("sent_bytes", [0, 3_000])
def test_sharding_and_word_joins_preserve_scores(spark, model, monkeypatch, sent_bytes):
    docs = create_local_df(spark, [(1, text(500)), (2, text(501, "grubx"))])
    expected = sorted(toxicity.score_toxicity(docs, model).collect())
    monkeypatch.setattr(class_models, "GROUP_NGRAMS", 200)
    monkeypatch.setattr(class_models, "BLOCKS_PER_COPY", 2)
    monkeypatch.setattr(class_models, "SENT_WORDS_BYTES", sent_bytes)
    assert sorted(toxicity.score_toxicity(docs, model).collect()) == expected
    assert [row.doc_id for row in toxicity.drop_toxic(docs, model).collect()] == [1]


def test_held_out_precision_and_recall(spark, medium_data):
    scores = jobs.toxicity_scores(spark, medium_data).filter("held_out")
    rows = scores.join(jobs.table(spark, medium_data, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.5 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_scores(spark, odd_corpus, tmp_path):
    scores = jobs.toxicity_scores(spark, odd_corpus).collect()
    assert len(scores) == len(corpora.make_edge_case_texts()) and all(
        0 <= row.score <= 1 for row in scores
    )
    tables = corpora.make_edge_case_tables()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    tables["labels"] = [
        (n, 1 if n in held_out_ids else label) for n, label in tables["labels"]
    ]
    assert_rows(
        jobs.toxicity_scores(spark, corpora.write_folder(tmp_path, **tables)), scores
    )


def test_scores_default_to_one_half_without_labels(spark, tmp_path):
    folder = corpora.write_folder(tmp_path, documents=[(1, "text"), (2, None)])
    assert_rows(
        jobs.toxicity_scores(spark, folder).select("score", "predicted"), [(0.5, 0)] * 2
    )
