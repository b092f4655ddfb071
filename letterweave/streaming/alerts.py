"""Alerts on overlap between archives, detected by matching a fetch stream against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY
from letterweave.operators.duplicates import GROUP
from letterweave.operators.layers import LAYER
from letterweave.operators.network import explode_endpoints, has_both_endpoints
from letterweave.operators.shuffles import lookup, skew_join
from letterweave.sources.schemas import TEXT, schema_of
from letterweave.sources.scratch import materialize
from letterweave.sources.segments import (
    KEY_HASH,
    IncrementalTable,
    cluster_by_key_hash,
    build_key_filter,
)
from letterweave.sources.tables import save_table_once
from letterweave.streaming.runtime import BatchOutput

ALERTS = schema_of(date=TEXT, source=TEXT, target=TEXT, evt_a=TEXT, evt_b=TEXT)


def _select_match_keys(df: DataFrame) -> DataFrame:
    """Select the match keys, layer and ID of letters with both endpoints and day precision."""
    is_matchable = has_both_endpoints() & (F.col("date_type") == DAY)
    return df.filter(is_matchable).select(*GROUP, LAYER, "evt")


def _find_matches(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Match ``incoming`` entries against each other and against ``existing`` entries.

    An entry is joined only to the other layers of its group, so every joined row is a match and a
    large group within a single archive causes no join explosion.
    """
    candidates = lookup(existing, incoming.select(*GROUP).distinct(), GROUP, "semi")
    entries = materialize(
        incoming.withColumn("is_new", F.lit(True))
        .unionByName(candidates.withColumn("is_new", F.lit(False)))
        .groupBy(*incoming.columns)
        .agg(F.bool_or("is_new").alias("is_new"))
    )
    partners = entries.select(
        *GROUP, F.col(LAYER).alias("layer"), F.col("evt").alias("partner")
    )
    probe_rows = (
        entries.filter("is_new")
        .join(partners.select(*GROUP, "layer").distinct(), list(GROUP))
        .filter(F.col(LAYER) != F.col("layer"))
    )
    return (
        skew_join(probe_rows, partners, [*GROUP, "layer"])
        .filter(F.col("evt") != F.col("partner"))
        .select(*GROUP, F.least("evt", "partner"), F.greatest("evt", "partner"))
        .toDF(*ALERTS.names)
        .distinct()
    )


def alert_duplicate_candidates(
    feed: DataFrame, snapshot: DataFrame, path: str
) -> DataFrame:
    """Append an alert for each new same-day match in a cleaned feed stream and return all alerts.

    A match is two letters from different layers with the same day, sender and recipient, at least
    one of them from the feed. The snapshot is read on the first run only; each batch then looks up
    just its own groups. Each batch's ``alerts`` table holds the matches first found in that batch.
    """
    spark = feed.sparkSession
    entries = _select_match_keys(feed)
    baseline = save_table_once(
        spark,
        f"{path}/snapshot",
        lambda: cluster_by_key_hash(_select_match_keys(snapshot), GROUP),
    )
    entries_table = IncrementalTable(spark, path, "entries", entries.schema, GROUP)
    alerts_table = IncrementalTable(spark, path, "raised", ALERTS, GROUP)

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        incoming = materialize(batch.distinct())
        key_filter = build_key_filter(incoming, GROUP)
        existing = (
            baseline.filter(key_filter)
            .drop(KEY_HASH)
            .union(entries_table.read(batch_id, key_filter))
        )
        new_alerts = _find_matches(incoming, existing).join(
            alerts_table.read(batch_id, key_filter), ALERTS.names, "anti"
        )
        new_alerts = materialize(new_alerts)
        return (
            {"alerts": new_alerts}
            | entries_table.segment(batch_id, incoming)
            | alerts_table.segment(batch_id, new_alerts)
        )

    BatchOutput(spark, path).run(entries, process_batch)
    return alerts_table.read()


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    """Return the first-seen time ``since`` per node and layer; null means it is in the snapshot."""
    first_seen = F.when(F.count("since") == F.count("*"), F.min("since"))
    return sightings.groupBy("node", LAYER).agg(first_seen.alias("since"))


def report_multi_layer_nodes(
    feed: DataFrame, snapshot: DataFrame, path: str
) -> DataFrame:
    """Return the nodes that gained a second layer from a feed stream, with the time as ``since``.

    The state is the earliest fetch time per node and layer; a late row can only make it earlier.
    Each batch also stores the snapshot rows for its nodes, so the report reads only that state.
    Both inputs must have aliases merged. The snapshot is read on the first run only.
    """
    spark = feed.sparkSession
    node_layers = explode_endpoints(snapshot, LAYER).select("node", LAYER).distinct()
    baseline = save_table_once(
        spark, f"{path}/snapshot", lambda: cluster_by_key_hash(node_layers, ["node"])
    )
    feed_nodes = explode_endpoints(
        feed, LAYER, F.col("fetched_at").alias("since")
    ).drop("type", "other")
    state_table = IncrementalTable(
        spark, path, "sightings", feed_nodes.schema, ["node"], _aggregate_first_seen
    )

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        incoming = materialize(_aggregate_first_seen(batch))
        snapshot_rows = baseline.filter(build_key_filter(incoming, ["node"])).join(
            incoming, "node", "semi"
        )
        updates = incoming.unionByName(
            snapshot_rows.drop(KEY_HASH), allowMissingColumns=True
        )
        return state_table.segment(batch_id, updates)

    BatchOutput(spark, path).run(feed_nodes, process_batch)
    node_window = Window.partitionBy("node")
    return (
        _aggregate_first_seen(state_table.read())
        .select(
            "node",
            F.count_if(F.col("since").isNull())
            .over(node_window)
            .alias("layers_before"),
            F.count("*").over(node_window).alias("layers_after"),
            "since",
            F.row_number()
            .over(node_window.orderBy(F.asc_nulls_first("since")))
            .alias("nth"),
        )
        .filter((F.col("nth") == 2) & (F.col("layers_before") < 2))
        .drop("nth")
    )
