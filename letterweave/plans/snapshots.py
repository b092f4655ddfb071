"""Jobs that store, reshape and refresh the snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from letterweave.operators import history, refresh, reshaping
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder
from letterweave.sources.tables import save_table
from letterweave.streaming.letters import merge_fetches


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edge snapshot and validate that it has the required columns."""
    return DataFolder(spark, data_dir).edges()


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Save the edge snapshot as a new version of ``output``, and read it back."""
    output_dir = output or new_work_folder(spark, "edges")
    return save_table(DataFolder(spark, data_dir).edges(), output_dir, partition_by)


def cast_all_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node snapshot with every column cast to string."""
    return reshaping.cast_all_to_string(DataFolder(spark, data_dir).nodes())


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshot and the feed; ``feed_id`` is null for snapshot rows."""
    data = DataFolder(spark, data_dir)
    return reshaping.union_extracts([data.edges(), data.feed().drop("fetched_at")])


def distinct_rows(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the edge snapshot on ``keys``, or on all columns if no keys are given."""
    return reshaping.distinct_rows(DataFolder(spark, data_dir).edges(), keys)


def upsert_letter_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the table at ``output``, which is initialized from the snapshot."""
    data = DataFolder(spark, data_dir)
    return merge_fetches(
        data.edges(), data.feed(), output or new_work_folder(spark, "edges")
    )


def letter_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each letter's version history with validity intervals (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    versions = history.version_history(data.edges(), data.feed())
    return save_table(versions, output or new_work_folder(spark, "history"))


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which letters the feed adds or changes, and in which columns."""
    data = DataFolder(spark, data_dir)
    return refresh.refresh_change_report(data.edges(), data.feed())
