"""Tests for multi-table report workflows and the CLI."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from letterweave import cli, reports
from letterweave.functions.terms import XSD_NAMESPACE
from letterweave.plans import (
    audits,
    cleaning_sql,
    completeness_sql,
    snapshots,
    snapshots_sql,
)
from letterweave.plans.catalog import jobs
from letterweave.sources.readers import DataFolder
from letterweave.sources.tables import current_version, read_table
from tests import odd_collection
from tests.builders import response_body, term, write_data_folder
from tests.compare import assert_matches_sql, assert_rows, sql_of


def test_report_tables_match_reference_sql(spark, odd_data, tmp_path, capsys):
    data = DataFolder(spark, odd_data)
    edges_path = str(tmp_path / "edges")
    output = tmp_path / "report"
    renamed_df = data.edges().withColumnsRenamed(
        {"source": "sender", "datasource": "shelf"}
    )
    renamed_df.write.parquet(edges_path)
    role_args = ["--edge-role", "source=sender", "--edge-role", "datasource=shelf"]
    input_args = [
        edges_path,
        data.path("actor_nodes"),
        "--labels",
        data.path("source_labels"),
    ]
    cli.main(["report", *input_args, *role_args, "--output", str(output)])
    assert current_version(spark, str(output)) in capsys.readouterr().out

    sql_by_table = {name: sql_of(job) for name, job in jobs().items()} | {
        "edges": cleaning_sql.CLEAN_LETTER_EDGES,
        "nodes": cleaning_sql.CLEAN_ACTOR_NODES,
        "headline": completeness_sql.QUALITY_REPORT,
    }
    written_tables = {
        folder.name for folder in output.glob("versions/*/*") if folder.is_dir()
    }
    for name in written_tables:
        assert_matches_sql(
            read_table(spark, str(output), name=name), sql_by_table[name], odd_data
        )

    cli.main(["report", *input_args, *role_args, "--output", str(output)])
    assert len(list(output.glob("versions/*"))) == 1


def test_restart_reuses_snapshots_only_for_same_graph(
    spark, odd_data, tmp_path, monkeypatch
):
    data = DataFolder(spark, odd_data)
    cli.main(["summarize-graph", data.path("vocab_triples"), "--output", str(tmp_path)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reports.extraction, "all_actors", lambda graph: 1 / 0)
        reports.summarize_graph(data.graph(), data.labels(), str(tmp_path))

    for _ in range(2):
        summary_df = reports.summarize_graph(data.graph(), data.labels(), str(tmp_path))
    assert_matches_sql(summary_df, sql_of(jobs()["graph_to_source_summary"]), odd_data)
    assert [
        len(list(tmp_path.glob(f"{name}/versions/*"))) for name in ("edges", "nodes")
    ] == [2, 2]


def test_summarizes_raw_response_files(spark, tmp_path, capsys):
    year = term("+1850", f"{XSD_NAMESPACE}integer")
    body = response_body({"evt": term("e"), "datasource": term("X"), "year": year})
    (tmp_path / "in").mkdir()
    # The last file is intentionally truncated.
    for name, text in {"first": body, "retry": body, "cut": body[:-3]}.items():
        (tmp_path / "in" / name).write_text(text)
    cli.main(
        [
            "summarize-responses",
            f"--files=letters={tmp_path}/in",
            f"--output={tmp_path}",
        ]
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/edges").select("evt", "year"), [("e", "1850")]
    )
    assert read_table(spark, f"{tmp_path}/rejected").first().doc_id.endswith("/cut")
    assert "day_dated_rows" in capsys.readouterr().out


def test_validation_saves_invalid_rows(spark, odd_data, tmp_path):
    violation_counts_df = audits.validate_snapshots(spark, odd_data, str(tmp_path))
    assert violation_counts_df.filter("violations > 0").count() == 8
    edges = DataFolder(spark, odd_data).edges()
    self_loops_df = read_table(spark, str(tmp_path), name="edges").filter(
        F.col("rule") == "self_loop"
    )
    expected_df = edges.filter("source = target").groupBy(*edges.columns).count()
    assert_rows(self_loops_df.select(*edges.columns, "violations"), expected_df)


def test_feed_upsert_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    tables = odd_collection.tables()
    feed = tables["letter_feed"]
    for batch_id, batch in enumerate([feed[::2], feed[1::2], feed[::2]]):
        data = write_data_folder(
            tmp_path / f"data{batch_id}", **tables | {"letter_feed": batch}
        )
        merged_df = snapshots.upsert_letter_feed(spark, data, str(tmp_path / "table"))
    assert_matches_sql(merged_df, snapshots_sql.UPSERT_LETTER_FEED, odd_data)
    assert len(list(tmp_path.glob("table/snapshot/versions/*"))) == 1


def test_source_totals_are_printed_and_saved(spark, small_data, tmp_path, capsys):
    graph_paths = [
        f"{small_data}/{name}.parquet" for name in ("triples", "vocab_triples")
    ]
    cli.main(["source-totals", *graph_paths, "--output", str(tmp_path)])
    saved_df = read_table(spark, str(tmp_path))
    assert_matches_sql(saved_df, sql_of(jobs()["source_totals"]), small_data)
    assert saved_df.first().datasource in capsys.readouterr().out


def test_run_command_applies_options_and_saves_output(spark, odd_data, tmp_path):
    options = ["--option", "high_degree=100", "--output", str(tmp_path)]
    cli.main(["run", "high_degree_nodes", odd_data, *options])
    assert_rows(
        read_table(spark, str(tmp_path)).select("node", "position"),
        [("p1", 1), ("p2", 2)],
    )


def test_jobs_command_lists_names_and_descriptions(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run source_sumary {data}", "try source_summary"),
        ("run source_summary {tmp}", "letter_edges.parquet does not exist"),
        ("run source_summary {data} --option depth=3", "no option depth"),
        ("run node_degrees {data} --option layer=shelf", "`shelf` does not exist"),
        ("run clean_letter_edges {data} --option strict=yes", "a value like false"),
        ("run clean_letter_edges {data} --option strict=true", "without a short label"),
        ("validate {data}/actor_lists.parquet {data} --output {tmp}", "evt is missing"),
        ("report a b --output {tmp} --conventions {tmp}/conventions.json", "colour"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, odd_data, tmp_path, capsys, arguments, complaint
):
    (tmp_path / "conventions.json").write_text(json.dumps({"colour": "red"}))
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.format(data=odd_data, tmp=tmp_path).split())
    assert exc_info.value.code != 0
    assert complaint in capsys.readouterr().err
