"""Helpers for streaming file sources, available-now queries and idempotent batch writes.

No job here uses a watermark, because fetches arrive weeks late and none may be dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from letterweave.sources import folders
from letterweave.sources.scratch import setting
from letterweave.sources.segments import batch_folder, count_completed_batches
from letterweave.sources.tables import current_version, save_tables

# State never expires, so use RocksDB to store it on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a single Parquet file, or a folder of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        parent, slash, name = re.sub(r"([\\*?\[\]{}])", r"\\\1", path).rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process everything that has arrived since the last run with this checkpoint, then stop."""
    with ExitStack() as stack:
        for key, value in STATE_SETTINGS.items():
            stack.enter_context(setting(spark, key, value))
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchOutput:
    """A sink that atomically writes each micro-batch's named tables under ``path``."""

    spark: SparkSession
    path: str

    def run(
        self,
        stream: DataFrame,
        build_tables: Callable[[DataFrame, int], Mapping[str, DataFrame]],
        mode: str = "append",
    ) -> None:
        """Save the tables of each new batch. A batch replayed on restart is not saved twice."""

        def save_batch(batch: DataFrame, batch_id: int) -> None:
            folder = batch_folder(self.path, batch_id)
            if current_version(self.spark, folder) is None:
                save_tables(build_tables(batch, batch_id), folder)
            else:
                # Stateful operators commit their state only when the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

        writer = stream.writeStream.outputMode(mode).foreachBatch(save_batch)
        run_available_now(self.spark, writer, f"{self.path}/checkpoint")

    def finished(self) -> Iterator[dict[str, str]]:
        """Yield a mapping of table name to path for each completed batch, newest first."""
        for batch_id in reversed(range(count_completed_batches(self.spark, self.path))):
            version = current_version(self.spark, batch_folder(self.path, batch_id))
            yield {
                name: f"{version}/{name}"
                for name in folders.children(self.spark, version)
            }

    def latest(self, table_name: str, schema: StructType) -> DataFrame:
        """Read a table from the latest completed batch; it is empty before the first batch."""
        latest_batch = islice(self.finished(), 1)
        return self.spark.read.schema(schema).parquet(
            *(paths[table_name] for paths in latest_batch)
        )
