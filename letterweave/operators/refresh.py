"""Incrementally refresh an edge table with newly fetched letters.

Rows with the same ``evt`` and ``fetched_at`` form one version of a letter. The latest fetch is the
current version, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import sorted_set
from letterweave.operators.shuffles import lookup
from letterweave.sources.schemas import EDGE_COLUMNS
from letterweave.sources.scratch import materialize


def current_versions(fetched: DataFrame) -> DataFrame:
    """Return each letter's latest version, deduplicated, with ``fetched_at`` as the last column."""
    latest_fetches = fetched.groupBy("evt").agg(F.max("fetched_at").alias("fetched_at"))
    columns = [
        name for name in fetched.columns if name not in ("feed_id", "fetched_at")
    ]
    current_rows = fetched.join(latest_fetches, ["evt", "fetched_at"], "semi")
    return current_rows.select(*columns, "fetched_at").distinct()


def with_null_fetched_at(snapshot: DataFrame) -> DataFrame:
    """Add a null ``fetched_at`` column so a snapshot matches the stored table's schema."""
    return snapshot.withColumn("fetched_at", F.lit(None).cast("timestamp_ltz"))


def upsert_letters(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all rows of re-fetched letters and insert new letters.

    Existing rows with a null ``fetched_at`` are treated as older than any fetch. An existing
    version newer than the update is kept, so the upsert is idempotent and order-independent.
    """
    update_keys = updates.select("evt").distinct()
    matched_rows = lookup(
        existing.filter(F.col("fetched_at").isNotNull()), update_keys, ["evt"], "semi"
    )
    latest_rows = current_versions(
        updates.unionByName(matched_rows, allowMissingColumns=True)
    )
    return lookup(existing, update_keys, ["evt"], "anti").unionByName(
        latest_rows, allowMissingColumns=True
    )


def refresh_change_report(edges: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each fetched letter as new, changed or unchanged, and list its changed columns."""
    in_old, in_new = F.col("old"), F.col("new")
    presence_aggs = F.bool_or(in_old).alias("old"), F.bool_or(in_new).alias("new")

    def tag_origin(df: DataFrame, is_old: bool) -> DataFrame:
        flags = {"old": F.lit(is_old), "new": F.lit(not is_old)}
        return df.select(*EDGE_COLUMNS).withColumns(flags)

    version_counts = feed.groupBy("evt").agg(
        F.count_distinct("fetched_at").alias("versions")
    )
    old_rows = tag_origin(lookup(edges, version_counts, ["evt"], "semi"), is_old=True)
    new_rows = tag_origin(current_versions(feed), is_old=False)
    row_diff = materialize(
        old_rows.union(new_rows).groupBy(*EDGE_COLUMNS).agg(*presence_aggs)
    )

    status = (
        F.when(~F.bool_or(in_old), "new")
        .when(F.bool_and(in_old & in_new), "unchanged")
        .otherwise("changed")
    )
    statuses = row_diff.groupBy("evt").agg(status.alias("status"))
    changes = (
        lookup(row_diff, statuses.filter(F.col("status") == "changed"), ["evt"], "semi")
        .unpivot(["evt", "old", "new"], list(EDGE_COLUMNS[1:]), "column", "value")
        .groupBy("evt", "column", "value")
        .agg(*presence_aggs)
        .filter(in_old != in_new)
        .groupBy("evt")
        .agg(sorted_set("column").alias("changed"))
    )
    changed_columns = F.coalesce("changed", F.array()).alias("changed_columns")
    return (
        statuses.join(version_counts, "evt")
        .join(changes, "evt", "left")
        .select("evt", "status", changed_columns, "versions")
    )
