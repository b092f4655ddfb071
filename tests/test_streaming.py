"""Tests for streaming jobs with late and duplicate rows, restarts and crashes."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from letterweave.operators import responses
from letterweave.plans import streams, streams_sql
from letterweave.sources import folders, schemas
from letterweave.sources.segments import (
    IncrementalTable,
    batch_folder,
    count_completed_batches,
    build_key_filter,
)
from letterweave.sources.tables import save_tables
from letterweave.streaming import ingest, letters
from letterweave.streaming.runtime import read_stream
from tests import odd_collection
from tests.builders import add_file, response_body, term, write_data_folder
from tests.compare import assert_matches_sql, assert_rows, sql_of

STREAM_SOURCE_TABLES = {
    streams.stream_result_ingest: "result_docs",
    streams.stream_latest_letters: "letter_feed",
    streams.stream_daily_completeness: "letter_feed",
    streams.stream_duplicate_candidates: "letter_feed",
    streams.stream_multi_layer_nodes: "letter_feed",
}


def prepare_stream_batches(
    folder: Path, stream_table: str, num_batches: int
) -> list[list[dict]]:
    """Write the static tables and return the streaming table's rows in random batches."""
    tables = odd_collection.tables()
    rows = tables.pop(stream_table)
    write_data_folder(folder, **tables)
    random.Random(4).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_batching_and_crashes_do_not_change_result(spark, tmp_path, monkeypatch, job):
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    first_batch, second_batch, third_batch = prepare_stream_batches(
        data, STREAM_SOURCE_TABLES[job], 3
    )
    original_touch = folders.touch

    def run_with_failure(after_commit: bool) -> None:
        def failing_touch(*args) -> None:
            if after_commit:
                original_touch(*args)
            raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(folders, "touch", failing_touch)
            job(spark, str(data), output)

    add_file(data, STREAM_SOURCE_TABLES[job], first_batch)
    assert_matches_sql(job(spark, str(data), output), sql_of(job), data)
    add_file(data, STREAM_SOURCE_TABLES[job], second_batch)
    run_with_failure(after_commit=False)
    run_with_failure(after_commit=True)
    add_file(data, STREAM_SOURCE_TABLES[job], third_batch)
    assert_matches_sql(job(spark, str(data), output), sql_of(job), data)
    assert_matches_sql(job(spark, str(data), output), sql_of(job), data)


def test_latest_letters_table_is_compacted_periodically(spark, tmp_path):
    data = tmp_path / "data"
    output = tmp_path / "output"
    for batch in prepare_stream_batches(data, "letter_feed", 4):
        add_file(data, "letter_feed", batch)
    feed_df = read_stream(
        spark, f"{data}/letter_feed.parquet", schemas.FEED, files_per_batch=1
    )
    latest_df = letters.upsert_latest_letters(feed_df, str(output), rewrite_every=3)
    assert_matches_sql(latest_df, streams_sql.STREAM_LATEST_LETTERS, data)
    assert len(list(output.glob("batches/*/versions/*/table"))) == 2
    assert len({Path(file).parent for file in latest_df.inputFiles()}) == 2


def test_compaction_limits_segment_count_and_write_amplification(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    path, rows_written = str(tmp_path), 0
    incremental_table = IncrementalTable(
        spark, path, "rows", spark.range(1).schema, ["id"]
    )
    for batch_id in range(22):
        assert count_completed_batches(spark, path) == batch_id
        segment = incremental_table.segment(
            batch_id, spark.range(batch_id, batch_id + 1)
        )
        rows_written += save_tables(segment, batch_folder(path, batch_id))[
            "rows"
        ].count()
    assert rows_written <= 22 * 3
    assert_rows(incremental_table.read(), spark.range(22))
    assert (
        len({Path(file).parent for file in incremental_table.read().inputFiles()}) == 3
    )

    filtered_df = incremental_table.read(
        near=build_key_filter(spark.range(4, 6), ["id"])
    )
    assert_rows(filtered_df, [(4,), (5,)])
    assert (
        "PushedFilters: [In(key_hash"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ingest_stores_typed_bindings_and_rejects_malformed_responses(spark, tmp_path):
    # The second body is intentionally truncated.
    body = response_body(
        {"n": term("+7", "xsd:integer")}, {"d": term("1850-03-07", "xsd:date")}
    )
    documents = [
        {
            "doc_id": doc_id,
            "request": request,
            "fetched_at": odd_collection.MIDNIGHT,
            "body": text,
        }
        for doc_id, (request, text) in enumerate(
            [("a/b", body), ("a/b", body[:-9]), ("c", body)]
        )
    ]
    output = str(tmp_path / "output")
    data = write_data_folder(tmp_path / "data", result_docs=documents)
    fetch_date = odd_collection.MIDNIGHT.date()
    counts_df = streams.stream_result_ingest(spark, data, output)
    assert_rows(counts_df, [(fetch_date, "a/b", 2, 1, 2), (fetch_date, "c", 1, 0, 2)])
    first, second = (
        ingest.read_bindings(spark, output, "a/b").orderBy("position").collect()
    )
    assert first.terms["n"].int_value == 7
    assert second.terms["d"].date_value == datetime.date(1850, 3, 7)
    assert_rows(
        ingest.read_rejected_responses(spark, output), [(1, responses.NOT_JSON)]
    )
