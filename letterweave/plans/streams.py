"""Jobs that read the feed or the responses as a stream.

Each job processes all available data and returns the current result. Rerunning with the same
``output`` resumes from the checkpoint; omitting it starts from scratch in a new work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.operators import cleaning
from letterweave.plans.inputs import dated_edges, layered_edges
from letterweave.sources import schemas
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder
from letterweave.streaming import alerts, ingest, letters
from letterweave.streaming.runtime import read_stream

# Maximum files per micro-batch when processing a backlog. Committed batches survive a restart.
FILES_PER_BATCH = 1_000


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    path = DataFolder(spark, data_dir).path("letter_feed")
    return read_stream(spark, path, schemas.FEED, FILES_PER_BATCH)


def _read_cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_sentinels(cleaning.merge_aliases(_read_feed(spark, data_dir)))


def stream_result_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest query responses incrementally, quarantine invalid ones and update daily counts."""
    path = DataFolder(spark, data_dir).path("result_docs")
    responses = read_stream(spark, path, schemas.RESPONSES, FILES_PER_BATCH)
    return ingest.ingest_responses(
        responses, output or new_work_folder(spark, "ingest")
    )


def stream_latest_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each letter's latest fetched version into the output table."""
    output_dir = output or new_work_folder(spark, "latest")
    return letters.upsert_latest_letters(_read_feed(spark, data_dir), output_dir)


def stream_daily_completeness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the completeness of incoming rows per archive and day."""
    output_dir = output or new_work_folder(spark, "completeness")
    return letters.update_daily_completeness(
        _read_cleaned_feed(spark, data_dir), output_dir
    )


def stream_duplicate_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag incoming letters that match another archive's letter on sender, recipient and day."""
    feed = cleaning.normalize_dates(_read_cleaned_feed(spark, data_dir))
    output_dir = output or new_work_folder(spark, "alerts")
    return alerts.alert_duplicate_candidates(
        feed, dated_edges(spark, data_dir), output_dir
    )


def stream_multi_layer_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report actors that newly appear in a second archive as letters arrive."""
    feed = _read_cleaned_feed(spark, data_dir)
    snapshot = layered_edges(spark, data_dir)
    output_dir = output or new_work_folder(spark, "sightings")
    return alerts.report_multi_layer_nodes(feed, snapshot, output_dir)
