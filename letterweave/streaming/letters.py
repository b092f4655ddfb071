"""Incremental upserts and completeness metrics for fetched letters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.functions.dates import to_utc_date
from letterweave.operators.completeness import EDGE_FIELDS
from letterweave.operators.layers import LAYER
from letterweave.operators.refresh import (
    current_versions,
    with_null_fetched_at,
    upsert_letters,
)
from letterweave.sources.schemas import FETCHED_EDGES
from letterweave.sources.segments import (
    IncrementalTable,
    batch_folder,
    count_completed_batches,
)
from letterweave.sources.tables import read_table, save_table_once, save_tables
from letterweave.streaming.runtime import BatchOutput

COMPACTION_INTERVAL = 16


def _open_changes_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(
        spark, path, "changes", FETCHED_EDGES, ["evt"], current_versions
    )


def read_merged_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot stored by ``merge_fetches`` with all merged fetches applied."""
    snapshot = with_null_fetched_at(read_table(spark, f"{path}/snapshot"))
    return upsert_letters(snapshot, _open_changes_table(spark, path).read())


def merge_fetches(snapshot: DataFrame, fetches: DataFrame, path: str) -> DataFrame:
    """Merge one batch of fetches into the table at ``path``, and return that table.

    The snapshot is copied on the first run and never rewritten. Each merge is atomic and stores
    only fetched versions.
    """
    spark = snapshot.sparkSession
    save_table_once(spark, f"{path}/snapshot", lambda: snapshot)
    batch_id = count_completed_batches(spark, path)
    changes = _open_changes_table(spark, path).segment(
        batch_id, fetches.select(*FETCHED_EDGES.names)
    )
    save_tables(changes, batch_folder(path, batch_id))
    return read_merged_snapshot(spark, path)


def read_latest_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read the last table compacted by ``upsert_latest_letters`` and apply any later changes."""
    base_paths, change_paths = [], []
    for table_paths in BatchOutput(spark, path).finished():
        if "table" in table_paths:
            base_paths.append(table_paths["table"])
            break
        change_paths.append(table_paths["changes"])
    reader = spark.read.schema(FETCHED_EDGES)
    base = reader.parquet(*base_paths)
    return upsert_letters(base, reader.parquet(*change_paths)) if change_paths else base


def upsert_latest_letters(
    feed: DataFrame, path: str, rewrite_every: int = COMPACTION_INTERVAL
) -> DataFrame:
    """Upsert the new rows of a feed stream into the table at ``path``, and return that table.

    The table is merge-on-read: most batches write only their own latest versions, so their cost
    scales with batch size. Every ``rewrite_every`` batches, a compaction rewrites the full table.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        if batch_id % rewrite_every:
            return {"changes": current_versions(batch)}
        return {
            "table": upsert_letters(
                read_latest_letters(batch.sparkSession, path), batch
            )
        }

    BatchOutput(feed.sparkSession, path).run(feed, upsert_batch)
    return read_latest_letters(feed.sparkSession, path)


def update_daily_completeness(
    feed: DataFrame, path: str, fields: Sequence[str] = EDGE_FIELDS
) -> DataFrame:
    """Update each field's non-null share per UTC day and layer from a cleaned feed stream.

    Rows are deduplicated by ``feed_id``, so a redelivered row counts once.
    """
    non_null_flags = feed.select(
        "feed_id",
        to_utc_date("fetched_at").alias("fetch_day"),
        LAYER,
        *(F.col(name).isNotNull().alias(name) for name in fields),
    )
    shares = (
        non_null_flags.dropDuplicates(["feed_id"])
        .groupBy("fetch_day", LAYER)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                (F.count_if(name) / F.count("*")).alias(f"{name}_share")
                for name in fields
            ),
        )
    )
    output = BatchOutput(feed.sparkSession, path)
    output.run(shares, lambda result, _: {"shares": result}, "complete")
    return output.latest("shares", shares.schema)
