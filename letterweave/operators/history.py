"""Letter version history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.operators.refresh import with_null_fetched_at
from letterweave.operators.shuffles import lookup
from letterweave.sources.schemas import EDGE_COLUMNS


def version_history(edges: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct rows of each ``version``, valid over ``[valid_from, valid_to)``.

    The snapshot precedes all fetches, and a fetch with no changes does not create a version.
    Changes are detected with a 128-bit digest of the rows, so windows process one row per fetch.
    """
    columns = [*EDGE_COLUMNS, "fetched_at"]
    all_edges = (
        with_null_fetched_at(edges)
        .select(*columns)
        .union(feed.select(*columns))
        .distinct()
    )
    row_json = F.to_json(F.struct(*EDGE_COLUMNS))
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), row_json)) for seed in range(2))
    )
    fetch_window = Window.partitionBy("evt").orderBy(F.asc_nulls_first("fetched_at"))
    versions = (
        all_edges.groupBy("evt", "fetched_at")
        .agg(digest.alias("digest"))
        .withColumn("before", F.lag("digest").over(fetch_window))
        .filter(~F.col("digest").eqNullSafe(F.col("before")))
        .withColumn("version", F.row_number().over(fetch_window))
        .withColumn("valid_to", F.lead("fetched_at").over(fetch_window))
    )
    return lookup(all_edges, versions, ["evt", "fetched_at"]).select(
        *EDGE_COLUMNS, "version", F.col("fetched_at").alias("valid_from"), "valid_to"
    )


def snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time edge snapshot from the output of ``version_history``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history.filter(has_started & not_expired).select(*EDGE_COLUMNS)
