"""Tests that run jobs on five synthetic letters and check hand-computed results."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from letterweave import cli
from letterweave.operators.history import snapshot_as_of
from letterweave.plans import duplicates, overlap, snapshots, structure
from letterweave.sources.tables import read_table
from tests.builders import letter, write_data_folder
from tests.compare import assert_rows

LETTERS = [
    letter("1", "a", "b", "X", fonds="F", date="7.3.1850", language="sv"),
    letter("2", "a", "b", "Y", fonds=None, date="1850-03-07", language="fi"),
    letter("3", "b", "a", "Y", fonds="F", date="1850"),
    letter("4", "a", "c", "X", fonds="G"),
    letter("5", "c", "b", "Y", fonds="G"),
]
DAYS = [datetime(2025, 3, day, tzinfo=timezone.utc) for day in range(1, 5)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    feed_rows = [
        LETTERS[3],
        LETTERS[3] | {"year": "1851"},
        LETTERS[3],
        letter("6", "d", None),
    ]
    reviews = [("2", "1", False), ("1", "2", True), ("3", "2", True), ("4", "5", False)]
    return write_data_folder(
        tmp_path_factory.mktemp("five"),
        letter_edges=LETTERS,
        letter_feed=[
            row | {"feed_id": -n, "fetched_at": DAYS[n]}
            for n, row in enumerate(feed_rows)
        ],
        actor_lists=[
            {"list_name": "mine", "person": person} for person in ("a", "a", "nobody")
        ],
        actor_nodes=[
            {
                "person": "a",
                "links": "u;v",
                "out_degree": 1,
                "sources": "Y;",
                "gender": "Female",
            },
            {"person": "a", "links": "u", "out_degree": 3},
            {"person": "c", "links": "v", "out_degree": 4, "sources": "X"},
        ],
        duplicate_reviews=[
            {"review_id": n, "evt_a": a, "evt_b": b, "same_letter": is_duplicate}
            for n, (a, b, is_duplicate) in enumerate(reviews)
        ],
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            structure.triangle_closure_gain,
            "*",
            [(node, 2, 1, 1, 1.0) for node in "abc"],
        ),
        (structure.connectivity_gain, "*", [(layer, 3, 1, 3, 1, 3) for layer in "XY"]),
        (
            structure.merged_actor_nodes,
            "person out_degree sources links members",
            [("a", 7, "X;Y", "u;v", ["a", "c"])],
        ),
        (
            duplicates.withdraw_confirmed_duplicates,
            "evt replaces",
            [("1", 2), ("4", 0), ("5", 0)],
        ),
        (
            duplicates.duplicate_rule_accuracy,
            "rule cases flagged recall",
            [("day", 3, 1, 0.5), ("year", 3, 0, 0.0), ("endpoints", 3, 1, 0.5)] * 2,
        ),
        (
            duplicates.merge_duplicate_letters,
            "evts languages",
            [(["1", "2"], ["fi", "sv"]), (["3"], []), (["4"], []), (["5"], [])],
        ),
        (
            overlap.shared_letters_matrix,
            "row_label col_label weight",
            [("Y", "Y", 3), ("X", "Y", 1), ("X", "X", 2)],
        ),
        (
            overlap.source_removal_impact,
            "*",
            [("X", 3, 2, 0, 1, 2), ("Y", 3, 3, 0, 2, 3)],
        ),
        (
            overlap.reciprocity_gain,
            "*",
            [("X", 2, 0, 1, 1, 0.5), ("Y", 3, 2, 0, 1, 0.0)],
        ),
        (
            snapshots.refresh_change_report,
            "*",
            [("4", "unchanged", [], 3), ("6", "new", [], 1)],
        ),
    ],
)
def test_job_returns_expected_rows(spark, data, job, columns, expected):
    assert_rows(job(spark, data).select(*columns.split()), expected)


def test_history_records_reverted_content_as_new_version(spark, data):
    history_df = snapshots.letter_version_history(spark, data).filter(
        "evt IN ('4', '6')"
    )
    assert_rows(
        history_df.select("evt", "year", "version", "valid_from", "valid_to"),
        [
            ("4", None, 1, None, DAYS[1]),
            ("4", "1851", 2, DAYS[1], DAYS[2]),
            ("4", None, 3, DAYS[2], None),
            ("6", None, 1, DAYS[3], None),
        ],
    )
    assert_rows(
        snapshot_as_of(history_df, DAYS[1]).select("evt", "year"), [("4", "1851")]
    )


@pytest.mark.parametrize(
    ("arguments", "columns", "expected"),
    [
        (
            "growth_out|actor_list=mine|layer=fonds",
            "actor source_rank prop",
            [("a", 3, 2.0)],
        ),
        ("node_degrees|actor_list=mine", "node degree", [("a", 4)]),
        ('edge_completeness|fields=["fonds"]', "fonds_share", [(1.0,), (2 / 3,)]),
        (
            'node_completeness_by_degree|fields=["sources"]|thresholds=[2]|filters={"person":"a"}',
            "min_degree n_nodes share",
            [(0, 3, 2 / 3), (2, 1, 0.0)],
        ),
        (
            'duplicate_candidates|date_type=YYYY.MM.DD|aggregates=["max(evt) e"]',
            "e",
            [("2",)],
        ),
    ],
)
def test_cli_passes_options_to_job(spark, data, tmp_path, arguments, columns, expected):
    job, *options = arguments.split("|")
    cli.main(
        ["run", job, data, f"--output={tmp_path}", *(f"--option={o}" for o in options)]
    )
    assert_rows(read_table(spark, str(tmp_path)).select(*columns.split()), expected)


def test_list_report_writes_expected_tables(spark, data, tmp_path):
    input_paths = [f"{data}/{name}.parquet" for name in ("letter_edges", "actor_lists")]
    cli.main(["list-report", *input_paths, f"--output={tmp_path}"])
    expected = {
        "degree_distribution": [("mine", 4, 1)],
        "actors_by_layer_count": [("mine", 2, "sender", 1), ("mine", 1, "receiver", 1)],
        "growth_quantiles": [("mine", 2, "sender", 1, 1.0, 1.0, 1.0)],
    }
    for name, rows in expected.items():
        assert_rows(read_table(spark, str(tmp_path), name=name), rows)


def test_layer_report_supports_custom_layer_column(spark, data, tmp_path):
    input_paths = [f"{data}/{name}.parquet" for name in ("letter_edges", "actor_nodes")]
    options = "--layer fonds --node-fields sources --thresholds 1 --filter gender=Female".split()
    cli.main(
        [
            "layer-report",
            *input_paths,
            *options,
            "--aggregate=min(evt) e",
            f"--output={tmp_path}",
        ]
    )
    expected = {
        "linked_layers": [(None, "F", 1)],
        "duplicate_groups": [("07-03-1850", "a", "b", 2, 2, [None, "F"], "1")],
        "node_completeness": [(0, "sources", 3, 2 / 3), (1, "sources", 1, 1.0)],
    }
    for name, rows in expected.items():
        assert_rows(read_table(spark, str(tmp_path), name=name), rows)
