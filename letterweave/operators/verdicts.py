"""Deduplicate letters using curators' pairwise verdicts, and score matching rules against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY, YEAR
from letterweave.functions.values import record, zero_if_null
from letterweave.graph.components import connected_components
from letterweave.operators.layers import LAYER
from letterweave.operators.shuffles import aggregate_by_keys, lookup, skew_join
from letterweave.sources.scratch import ScratchDir

# The date type each rule matches on, in addition to sender and recipient.
RULES = {"day": DAY, "year": YEAR, "endpoints": None}


def get_latest_verdicts(verdicts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the latest non-null verdict per letter pair in ``edges``, with ``evt_a < evt_b``."""
    valid_verdicts = verdicts.filter(
        F.col("same_letter").isNotNull() & (F.col("evt_a") != F.col("evt_b"))
    )
    pair_keys = F.least("evt_a", "evt_b").alias("evt_a"), F.greatest(
        "evt_a", "evt_b"
    ).alias("evt_b")
    pairs = valid_verdicts.groupBy(*pair_keys).agg(
        F.max_by("same_letter", "review_id").alias("same_letter")
    )
    letters = edges.select("evt").distinct()
    for join_key in ("evt_a", "evt_b"):
        pairs = lookup(pairs, letters.toDF(join_key), [join_key], "semi")
    return pairs


def find_confirmed_duplicates(verdicts: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each confirmed duplicate ``evt`` to the smallest ID in its connected component."""
    confirmed_pairs = (
        get_latest_verdicts(verdicts, edges)
        .filter("same_letter")
        .select("evt_a", "evt_b")
    )
    scratch = ScratchDir(edges.sparkSession, "verdicts")
    components = connected_components(
        scratch.save(confirmed_pairs.toDF("source", "target")).rows
    )
    scratch.keep_only()
    duplicates = components.filter(F.col("node") != F.col("component"))
    return duplicates.select(
        F.col("node").alias("evt"), F.col("component").alias("kept_evt")
    )


def remove_withdrawn_letters(edges: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Drop withdrawn letters and record how many letters each remaining one ``replaces``."""
    replacement_counts = withdrawn.groupBy(F.col("kept_evt").alias("evt")).agg(
        F.count("*").alias("replaces")
    )
    replacement_counts = replacement_counts.union(withdrawn.select("evt", F.lit(-1)))
    joined = lookup(edges.drop("replaces"), replacement_counts, ["evt"], "left")
    return joined.withColumn("replaces", zero_if_null("replaces")).filter(
        F.col("replaces") >= 0
    )


def _rule_keys(edges: DataFrame) -> DataFrame:
    """Build each letter's match keys per rule, setting ``only_layer`` if a key has just one."""
    match_keys = (
        F.when(
            F.lit(True) if date_type is None else F.col("date_type") == date_type,
            record(
                rule=F.lit(rule), date=F.lit("") if date_type is None else F.col("date")
            ),
        )
        for rule, date_type in RULES.items()
    )
    keyed_edges = edges.select(
        "evt",
        "source",
        "target",
        LAYER,
        F.inline(F.array_compact(F.array(*match_keys))),
    )
    only_layer = F.when(F.min(LAYER) == F.max(LAYER), F.min(LAYER)).alias("only_layer")
    return aggregate_by_keys(
        keyed_edges, ["evt", "rule", "source", "target", "date"], only_layer
    )


def duplicate_rule_accuracy(verdicts: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute precision and recall per rule on labelled pairs, with and without ``same_sources``."""
    scratch = ScratchDir(edges.sparkSession, "rules")
    labelled_pairs = scratch.save(
        get_latest_verdicts(verdicts, edges), duplicates=F.count_if("same_letter")
    )
    reviewed_letters = labelled_pairs.rows.select(
        F.explode(F.array("evt_a", "evt_b")).alias("evt")
    ).distinct()
    match_keys = scratch.save(
        _rule_keys(lookup(edges, reviewed_letters, ["evt"], "semi"))
    ).rows
    keys_a, keys_b = (
        match_keys.withColumnsRenamed({"evt": f"evt_{side}", "only_layer": side})
        for side in "ab"
    )
    join_keys = ["evt_b", "rule", "source", "target", "date"]
    matches = lookup(
        skew_join(labelled_pairs.rows, keys_a, ["evt_a"]), keys_b, join_keys
    )
    same_sources_flag = F.explode(F.lit([False, True]))
    match_counts = (
        matches.withColumn("same_sources", same_sources_flag)
        .filter(
            F.col("same_sources") | F.coalesce(F.col("a") != F.col("b"), F.lit(True))
        )
        .select("rule", "same_sources", *labelled_pairs.rows.columns)
        .distinct()
        .groupBy("rule", "same_sources")
        .agg(
            F.count("*").alias("flagged"), F.count_if("same_letter").alias("confirmed")
        )
    )
    rules = edges.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(RULES))).alias("rule"),
        same_sources_flag.alias("same_sources"),
        F.lit(labelled_pairs.count).cast("bigint").alias("cases"),
        F.lit(labelled_pairs.metrics["duplicates"]).cast("bigint").alias("duplicates"),
    )
    return scratch.finish(
        rules.join(match_counts, ["rule", "same_sources"], "left")
        .fillna(0, ["flagged", "confirmed"])
        .withColumn("precision", F.try_divide("confirmed", "flagged"))
        .withColumn("recall", F.try_divide("confirmed", "duplicates"))
    )
