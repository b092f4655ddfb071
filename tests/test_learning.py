"""Tests for held-out model accuracy and the absence of target leakage."""

from __future__ import annotations

import unicodedata
from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from letterweave import vocabulary as v
from letterweave.conventions import SENTINELS
from letterweave.learning import duplicate_pairs, languages, proxies, years
from letterweave.operators.cleaning import normalize_dates
from letterweave.plans import predictions
from letterweave.plans.inputs import dated_edges
from letterweave.sources.schemas import VERDICTS
from tests.builders import letter, read_rows, statement, table
from tests.compare import assert_rows


def index_by_key(df) -> dict:
    rows = df.collect()
    rows_by_key = {row[0]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_language_model_beats_majority_class_baseline(spark, medium_data):
    rows = index_by_key(predictions.impute_letter_language(spark, medium_data))
    assert rows.keys() == {row["evt"] for row in read_rows(medium_data, "letter_edges")}
    labelled = [row for row in rows.values() if row.known_language is not None]
    class_counts = Counter(row.known_language for row in labelled)
    assert all(
        r.predicted_language in class_counts and 0 < r.confidence <= 1
        for r in rows.values()
    )
    n_errors = sum(row.predicted_language != row.known_language for row in labelled)
    assert n_errors <= 0.4 * (len(labelled) - max(class_counts.values()))


def test_language_prediction_has_no_target_leakage(spark):
    other_letters = [
        letter("same pair", "a", "b", language=f"sv;;{SENTINELS['language']}"),
        letter("bilingual", "a", "b", language="fi"),
        letter("bilingual", "a", "b", language="de"),
        letter("stranger", None, None, "Y"),
        *(letter(f"e{n}", "c", "d", language="fi") for n in range(3)),
    ]

    def predict(language: str | None):
        edges = table(
            spark,
            "letter_edges",
            [letter("own", "a", "b", language=language)] * 2 + other_letters,
        )
        return index_by_key(languages.impute_letter_language(edges))

    labelled = predict("ru")
    unlabelled = predict(None)
    assert labelled["own"][1:3] == ("ru", "sv")
    assert labelled["own"][2:] == pytest.approx(unlabelled["own"][2:])
    assert (
        labelled["same pair"].known_language,
        labelled["bilingual"].known_language,
    ) == ("sv", None)
    assert labelled["stranger"].predicted_language == "fi"


def test_fonds_predicts_language_for_unseen_actors(spark):
    rows = [
        letter(f"s{n}", f"a{n}", f"b{n}", "X", fonds="F", language="sv")
        for n in range(20)
    ]
    rows += [
        letter(f"f{n}", f"c{n}", f"d{n}", "X", fonds="G", language="fi")
        for n in range(80)
    ]
    predicted = languages.impute_letter_language(
        table(spark, "letter_edges", rows)
    ).collect()
    assert all(row.predicted_language == row.known_language for row in predicted)


def test_language_imputation_does_not_broadcast_letters(spark, moved):
    rows = [
        letter(f"e{n}", f"a{n % 2}", "b", language=("fi", "sv")[n % 2])
        for n in range(1_000)
    ]
    rows += [{**row, "target": "c"} for row in rows[:500]]
    predicted = index_by_key(
        languages.impute_letter_language(table(spark, "letter_edges", rows))
    )
    assert all(
        predicted[row["evt"]].predicted_language == row["language"] for row in rows
    )
    assert moved["broadcast"] < 100


def test_predictions_use_all_co_authors(spark):
    rows = [
        letter(f"s{n}", "a", f"r{n}", language="sv", date="1.1.1810") for n in range(20)
    ]
    rows += [
        letter(f"f{n}", "b", f"q{n}", language="fi", date="1.1.1880") for n in range(80)
    ]
    rows += [
        letter(f"joint{n}", sender, None)
        for n in range(20)
        for sender in ("a", f"new{n}")
    ]
    edges = normalize_dates(table(spark, "letter_edges", rows))
    nodes = table(spark, "actor_nodes")
    predicted_languages = languages.impute_letter_language(edges).filter(
        "evt LIKE 'joint%'"
    )
    predicted_years = years.estimate_letter_year(edges, nodes).filter(
        "evt LIKE 'joint%'"
    )
    assert_rows(predicted_languages.select("predicted_language"), [("sv",)] * 20)
    assert_rows(predicted_years.select("predicted_year"), [(1810,)] * 20)


def test_multi_recipient_letter_matches_each_single_recipient_copy(spark):
    rows = [
        letter(evt, "a", f"r{n}") for n in range(5) for evt in ("circular", f"copy{n}")
    ]
    rows += [letter(f"{side}{n}", "a", f"t{n}") for n in range(60) for side in "xy"]
    pairs = [("circular", f"copy{n}", None) for n in range(5)]
    pairs += [
        (f"x{n}", f"y{n + offset}", not offset) for n in range(59) for offset in (0, 1)
    ]
    review_rows = [
        dict(zip(VERDICTS.names, (n, *pair))) for n, pair in enumerate(pairs)
    ]
    edges = normalize_dates(table(spark, "letter_edges", rows))
    reviews = table(spark, "duplicate_reviews", review_rows)
    scores = duplicate_pairs.score_duplicate_pairs(reviews, edges)
    assert scores.filter("evt_a = 'circular' AND probability > 0.9").count() == 5


def test_year_model_beats_median_baseline(spark, medium_data):
    rows = index_by_key(predictions.estimate_letter_year(spark, medium_data))
    assert rows.keys() == {row["evt"] for row in read_rows(medium_data, "letter_edges")}
    labelled = [row for row in rows.values() if row.known_year is not None]
    known_years = [row.known_year for row in labelled]
    min_year = min(known_years)
    median_year = median(known_years)
    max_year = max(known_years)
    assert all(min_year <= row.predicted_year <= max_year for row in rows.values())
    mae = fmean(abs(row.predicted_year - row.known_year) for row in labelled)
    assert mae <= 0.5 * fmean(abs(year - median_year) for year in known_years)


def test_year_estimation_shuffle_volume_is_bounded(spark, configure, moved):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        letter(f"e{n}", f"a{n % 2}", "b", date=f"1.1.18{n % 2}0") for n in range(1_000)
    ]
    edges = normalize_dates(table(spark, "letter_edges", rows))
    nodes = table(
        spark, "actor_nodes", [{"person": p, "birthyear": 1770} for p in ("a0", "b")]
    )
    predicted = years.estimate_letter_year(edges, nodes).select("evt", "predicted_year")
    assert_rows(predicted, [(f"e{n}", 1800 + 10 * (n % 2)) for n in range(1_000)])
    assert moved["shuffled"] < 12 * len(rows)


def test_year_prediction_has_no_target_leakage(spark):
    other_letters = [
        *(letter(f"early {n}", "a", "b", date=f"1.1.{1820 + n}") for n in range(3)),
        *(letter(f"late {n}", "c", "d", date=f"1.1.{1890 + n}") for n in range(3)),
        letter("two years", None, None, date="1.1.1850"),
        letter("two years", None, None, date="1.1.1851"),
    ]
    birth_years = {"a": 1780, "c": 1850, "young": 1900}
    nodes = table(
        spark,
        "actor_nodes",
        [{"person": p, "birthyear": y} for p, y in birth_years.items()],
    )

    def predict(sender: str, date: str | None):
        edges = table(
            spark,
            "letter_edges",
            [letter("own", sender, None, date=date), *other_letters],
        )
        return index_by_key(years.estimate_letter_year(normalize_dates(edges), nodes))

    labelled = predict("a", "1.1.1900")
    assert labelled["own"].predicted_year == predict("a", None)["own"].predicted_year
    assert labelled["own"].predicted_year == pytest.approx(1821, abs=3)
    assert (labelled["own"].known_year, labelled["two years"].known_year) == (
        1900,
        None,
    )
    assert predict("young", "1.1.1930")["own"].predicted_year == 1892


@pytest.fixture(scope="module")
def pair_scores(spark, medium_data):
    return index_by_key(predictions.score_duplicate_pairs(spark, medium_data))


def test_duplicate_scores_meet_auc_threshold(pair_scores, medium_data):
    letter_ids = {row["evt"] for row in read_rows(medium_data, "letter_edges")}
    reviews = read_rows(medium_data, "duplicate_reviews")
    scorable = {
        row["review_id"]
        for row in reviews
        if {row["evt_a"], row["evt_b"]} <= letter_ids
    }
    assert pair_scores.keys() == scorable
    assert all(0 < row.probability < 1 for row in pair_scores.values())
    positive_scores, negative_scores = (
        [row.probability for row in pair_scores.values() if row.same_letter is label]
        for label in (True, False)
    )
    assert (
        fmean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.82
    )


def test_duplicate_score_is_invariant_to_own_labels_pair_order_and_ids(
    spark, medium_data, pair_scores
):
    pair = next(row for row in pair_scores.values() if row.same_letter)
    conflicting_review = {
        "evt_a": pair.evt_b,
        "evt_b": pair.evt_a,
        "same_letter": False,
    }
    reviews = read_rows(medium_data, "duplicate_reviews")
    reviews += [conflicting_review | {"review_id": -i} for i in range(1, 50)]
    swapped = [
        row | {"evt_a": row["evt_b"][::-1], "evt_b": row["evt_a"][::-1]}
        for row in reviews
    ]
    edges = dated_edges(spark, medium_data).withColumn("evt", F.reverse("evt"))
    scores = index_by_key(
        duplicate_pairs.score_duplicate_pairs(
            table(spark, "duplicate_reviews", swapped), edges
        )
    )
    assert (
        scores[pair.review_id].probability == scores[-1].probability == pair.probability
    )


def test_proxy_matching_meets_precision_and_recall_thresholds(spark, medium_data):
    rows = index_by_key(predictions.match_actor_proxies(spark, medium_data)).values()
    assert all(
        (row.confidence is None) == (row.predicted_person is None) for row in rows
    )
    assert all(0 < row.confidence <= 1 for row in rows if row.confidence is not None)
    labelled = [row for row in rows if row.known_person is not None]
    proxies_per_actor = Counter(row.known_person for row in labelled)
    n_correct = sum(row.predicted_person == row.known_person for row in labelled)
    assert n_correct >= 0.9 * sum(row.predicted_person is not None for row in labelled)
    assert n_correct >= 0.85 * sum(
        proxies_per_actor[row.known_person] > 1 for row in labelled
    )


def test_proxy_matching_handles_name_variants_without_target_leakage(spark):
    # All people in this test are fictional.
    records = {
        "plain": ("Kvistén, Åke", "elder", 1800),
        "shouted": (" KVISTÉN, ÅKE (b. 1800)", "elder", 1800),
        "namesake": ("Kvistén, Åke", "younger", 1860),
        "respelled": (unicodedata.normalize("NFD", "Åke Cwistén"), "younger", 1860),
        "initial": ("Kvistén, Å.", None, 1800),
        "misspelt": ("Kvisthén, Åke", None, 1800),
        "twice named": ("Kvistén, Åke", None, 1860),
        "stranger": ("Kvistén, Berta", None, None),
        "own": ("Kvistén, Åke", None, 1860),
    }
    graph = [statement("letter", v.RECIPIENT, "nameless")]
    graph += [
        statement("twice named", v.LABEL, "The Younger Master of the Northern Mill")
    ]
    for proxy, (name, actor, birth_year) in records.items():
        graph += [
            statement(f"from {proxy}", v.AUTHOR, proxy),
            statement(proxy, v.LABEL, name),
        ]
        graph += [statement(proxy, v.PROXY_FOR, actor)] if actor else []
        graph += [statement(proxy, v.BIRTH, f"_:{birth_year}")] if birth_year else []
        graph += (
            [statement(f"_:{birth_year}", v.SPAN_BEGIN, f"{birth_year}-01-01")]
            if birth_year
            else []
        )

    def predict(actor: str):
        triples = table(
            spark, "triples", [*graph, statement("own", v.PROXY_FOR, actor)]
        )
        return index_by_key(proxies.match_actor_proxies(triples))

    mislinked = predict("elder")
    correctly_linked = predict("younger")
    assert mislinked["own"][1:3] == ("elder", "younger")
    assert mislinked["own"][2:] == pytest.approx(correctly_linked["own"][2:])
    expected = {
        "initial": "elder",
        "respelled": "younger",
        "stranger": None,
        "nameless": None,
    }
    expected |= {"misspelt": "elder", "twice named": "younger"}
    assert {
        proxy: correctly_linked[proxy].predicted_person for proxy in expected
    } == expected
