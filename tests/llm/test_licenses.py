import pytest

from letterweave.llm import jobs
from letterweave.llm.license_templates import NOTICES, Template
from letterweave.llm.licenses import scan_licenses
from tests.llm.corpora import create_local_df, generate_text, with_conflicting_columns

# Synthetic license text with twenty distinct words.
WORDS = [f"term{n}" for n in range(20)]
LICENSE_TEMPLATES = [Template("made-up", " ".join(WORDS))]


def collect_spans(spark, texts, templates=LICENSE_TEMPLATES):
    docs = with_conflicting_columns(create_local_df(spark, list(enumerate(texts))))
    rows = sorted(scan_licenses(docs, templates).collect())
    return [
        [(s.first_word, s.last_word, round(s.score, 3)) for s in row.spans]
        for row in rows
    ]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    passages = [
        ["before", *WORDS, "after"],
        [*WORDS[:10], "two", "more", *WORDS[10:]],
        WORDS[:9] + WORDS[10:],
        [*WORDS[:9], "other", *WORDS[10:]],
        WORDS + WORDS,
        WORDS[10:] + WORDS[:10],
        [*WORDS[:10], generate_text(1, 30), *WORDS[10:]],
        WORDS[:8],
    ]
    assert collect_spans(spark, [" ".join(passage) for passage in passages]) == [
        [(1, 20, 1.0)],
        [(0, 21, 0.909)],
        [(0, 18, 0.95)],
        [(0, 19, 0.95)],
        [(0, 19, 1.0), (20, 39, 1.0)],
        [],
        [],
        [],
    ]


def test_allows_insertion_up_to_max_edit_distance(spark):
    passages = [[*WORDS[:10], *["extra"] * count, *WORDS[10:]] for count in (5, 8, 9)]
    texts = [" ".join(passage) for passage in passages]
    assert collect_spans(spark, texts) == [[(0, 24, 0.8)], [(0, 27, 0.714)], []]
    lenient_templates = [Template("made-up", " ".join(WORDS), 0.0)]
    assert collect_spans(spark, texts[2:], lenient_templates) == [[(0, 28, 0.69)]]


def test_detects_clear_bsd_variant(spark):
    bsd = next(notice for notice in NOTICES if notice.label == "bsd")
    clause = "permitted (subject to the limitations in the disclaimer below)"
    assert collect_spans(spark, [bsd.text.replace("permitted", clause)], [bsd]) == [
        [(0, 28, 0.724)]
    ]


def test_spurious_hit_within_edit_budget_does_not_affect_match(spark):
    passage = [*WORDS[:3], *["extra"] * 5, *WORDS[:9], "other", *WORDS[10:]]
    assert collect_spans(spark, [" ".join(passage)]) == [[(8, 27, 0.95)]]


def test_reports_all_overlapping_matches(spark):
    spans = collect_spans(
        spark, ["no no no no no"], [Template("echo", "no no no no", 1.0)]
    )
    assert spans == [[(0, 3, 1.0), (1, 4, 1.0)]]


def test_detects_every_notice_in_code_comments(spark):
    texts = [
        f"{generate_text(1, 20)}, {n.text.upper()}".replace(", ", ",\n# ")
        for n in NOTICES
    ]
    rows = sorted(
        scan_licenses(create_local_df(spark, list(enumerate(texts)))).collect()
    )
    for notice, row in zip(NOTICES, rows):
        assert (notice.label, 20, 1.0) in [
            (s.label, s.first_word, s.score) for s in row.spans
        ]


def test_scans_duplicate_rows_and_null_ids_independently(spark):
    rows = [(1, "cc by nc"), (1, "cc by nc"), (1, "other"), (None, "cc by nc cc by nc")]
    actual = [
        (r.n_words, len(r.spans))
        for r in scan_licenses(create_local_df(spark, rows)).collect()
    ]
    assert sorted(actual) == [(1, 0), (3, 1), (3, 1), (6, 2)]


def test_rejects_template_shorter_than_one_ngram(spark):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(
            create_local_df(spark, [(1, "text")]), [Template("short", "two words")]
        )


def test_job_adds_labels_without_python_udfs(spark, medium_data):
    scanned_df = jobs.license_scan(spark, medium_data)
    rows = scanned_df.collect()
    assert {"gpl-3", "all-rights-reserved", "mit"} <= {row.labels for row in rows}
    assert all(
        row.base_labels in row.labels and row.score == bool(row.labels) for row in rows
    )
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )
