"""Tests for importing a dump that is too large for a single task."""

from __future__ import annotations

from pyspark.sql import functions as F

from letterweave import imports
from letterweave.operators import shuffles
from tests.compare import assert_rows


def test_skewed_predicate_and_subject_are_split_across_write_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "TASK_ROWS", 200)
    triples = [("circular", "to", f"r{n}") for n in range(1_000)] + [
        ("circular", "from", "a")
    ]
    dump_path = tmp_path / "dump.nt"
    dump_path.write_text("".join(f"<{s}> <{p}> <{o}> .\n" for s, p, o in triples * 2))
    imported = imports.import_graph_dump(
        spark, [str(dump_path)], {}, str(tmp_path / "data")
    )
    assert_rows(imported.select("s", "p", "o"), triples)
    rows_per_file = imported.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in rows_per_file) <= 200
