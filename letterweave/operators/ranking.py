"""Assign global row numbers in a given sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.sources.scratch import materialize


def number_layers(layers: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``position`` to a DataFrame already aggregated to one row per archive."""
    return layers.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def number_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive, 1-based ``position`` to a DataFrame of any size.

    Each range partition of the sorted rows is numbered independently, then offset by the row
    counts of the preceding partitions. The sorted rows are checkpointed because partition
    boundaries are sampled and would differ between evaluations.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_index").alias("last")
    )
    end_position = F.sum("size").over(Window.orderBy("_range"))
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = F.broadcast(
        partition_stats.select("_range", (end_position - F.col("last")).alias("_shift"))
    )
    return sorted_df.join(offsets, "_range").select(
        *df.columns, (F.col("_index") + F.col("_shift")).alias("position")
    )
