"""Score whether two catalogue entries are duplicates, using curator-labelled pairs.

Implements the Fellegi-Sunter (1969) record linkage model: each field of a pair is compared, and
each outcome is weighted by its likelihood ratio between matches and non-matches. Scores are
cross-validated: each fold is scored with weights fitted on the other folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.conventions import SENTINELS
from letterweave.functions.dates import DAY, year_span
from letterweave.functions.values import sorted_set, split_list
from letterweave.operators.layers import LAYER
from letterweave.operators.shuffles import lookup, skew_join
from letterweave.sources.scratch import ScratchDir

FOLDS = 10
SCALAR_FIELDS = ("source", "target", "fonds", "year", LAYER)
LIST_FIELDS = ("sending_place", "target_place", "language")
# Pseudo-count added to each outcome, split between the classes according to the prior.
SMOOTHING = 4.0


def _extract_field_values(edges: DataFrame) -> DataFrame:
    """Unpivot the edges into distinct ``(evt, field, value)`` rows."""
    missing_values = F.lit(["", *SENTINELS.values()])
    field_arrays = {
        "days": F.array(F.when(F.col("date_type") == DAY, F.col("date"))),
        **{name: F.array(name) for name in SCALAR_FIELDS},
        **{
            name: F.array_except(split_list(name), missing_values)
            for name in LIST_FIELDS
        },
    }
    unpivoted = edges.withColumns(field_arrays).unpivot(
        "evt", list(field_arrays), "field", "value"
    )
    return unpivoted.withColumn("value", F.explode("value")).dropna().distinct()


def _build_profiles(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Build a ``profile`` per ``evt``: year range, populated fields, value count and digest."""
    first, last = year_span(F.col("date_type"), F.col("date"))
    year_ranges = edges.groupBy("evt").agg(
        F.min(first).alias("first"), F.max(F.greatest(first, last)).alias("last")
    )
    field_stats = values.groupBy("evt").agg(
        sorted_set("field").alias("fields"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("field", "value")).alias("digest"),
    )
    joined = year_ranges.join(field_stats, "evt", "left")
    return joined.select("evt", F.struct(*joined.columns[1:]).alias("profile"))


def _find_matching_fields(profile_pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Find each pair's fields that share a value, probing the larger letter with the smaller."""
    a_is_smaller = F.col("a.size") <= F.col("b.size")
    ids = F.when(a_is_smaller, F.array("evt_a", "evt_b")).otherwise(
        F.array("evt_b", "evt_a")
    )
    pairs = profile_pairs.select(
        "evt_a", "evt_b", ids[0].alias("evt"), ids[1].alias("larger")
    )
    probe_values = skew_join(pairs.distinct(), values, ["evt"])
    lookup_values = values.toDF("larger", "field", "value")
    matches = lookup(probe_values, lookup_values, lookup_values.columns, "semi")
    return matches.groupBy("evt_a", "evt_b").agg(
        F.collect_set("field").alias("agreeing")
    )


def _compare_profiles(a: Column, b: Column) -> list[Column]:
    """Return the comparison vector for two profiles. Symmetric in ``a`` and ``b``."""

    def compare_field(name: str) -> Column:
        both_present = F.array_contains(a["fields"], name) & F.array_contains(
            b["fields"], name
        )
        agrees = F.array_contains("agreeing", name)
        return F.when(agrees, "agree").when(both_present, "differ").otherwise("unknown")

    max_span = F.greatest(a["last"] - a["first"], b["last"] - b["first"])
    date_outcome = (
        F.when(
            compare_field("days") != "unknown",
            F.concat(F.lit("days "), compare_field("days")),
        )
        .when(a["first"].isNull() | b["first"].isNull(), "unknown")
        .when((a["last"] < b["first"]) | (b["last"] < a["first"]), "years differ")
        .when(max_span == 0, "same year")
        .when((a["first"] == b["first"]) & (a["last"] == b["last"]), "same range")
        .otherwise("ranges overlap")
    )
    # The estimated year is largely redundant with the date, so combine them into one comparison.
    fields = [name for name in (*SCALAR_FIELDS, *LIST_FIELDS) if name != "year"]
    return [
        F.concat_ws(", year ", date_outcome, compare_field("year")),
        *map(compare_field, fields),
    ]


def _fit_match_weights(outcomes: DataFrame) -> DataFrame:
    """Fit the out-of-fold log ``weight`` and ``prior`` log odds for each fold and outcome."""
    is_match = F.col("same_letter")
    counts = outcomes.groupBy("comparison", "outcome", "fold").agg(
        F.count_if(is_match).alias("same"), F.count_if(~is_match).alias("different")
    )

    def sum_out_of_fold(name: str, *keys: str) -> Column:
        all_folds = Window.partitionBy(*keys)
        current_fold = Window.partitionBy(*keys, "fold")
        return F.sum(name).over(all_folds) - F.sum(name).over(current_fold)

    same, different = (
        sum_out_of_fold(name, "comparison") + 1 for name in ("same", "different")
    )
    match_rate = same / (same + different)
    odds = (
        sum_out_of_fold("same", "comparison", "outcome") + SMOOTHING * match_rate
    ) / (
        sum_out_of_fold("different", "comparison", "outcome")
        + SMOOTHING * (1 - match_rate)
    )
    prior = F.log(same / different)
    return counts.repartition("comparison").select(
        "comparison",
        "outcome",
        "fold",
        (F.log(odds) - prior).alias("weight"),
        prior.alias("prior"),
    )


def score_duplicate_pairs(
    labels: DataFrame, edges: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Add a match ``probability`` to each labelled pair with both letters in the cleaned edges.

    Folds are assigned by hashing the contents of the two letters, so all labels for a pair, in
    either order, are held out together.
    """
    letter_ids = labels.select(
        F.explode(F.array("evt_a", "evt_b")).alias("evt")
    ).distinct()
    scratch = ScratchDir(edges.sparkSession, "pairs")
    labelled_edges = scratch.save(lookup(edges, letter_ids, ["evt"], "semi")).rows
    values = scratch.save(_extract_field_values(labelled_edges)).rows
    profiles = scratch.save(_build_profiles(labelled_edges, values)).rows
    joined = labels.join(profiles.toDF("evt_a", "a"), "evt_a")
    joined = joined.join(profiles.toDF("evt_b", "b"), "evt_b")
    joined = joined.join(
        _find_matching_fields(joined, values), ["evt_a", "evt_b"], "left"
    )
    fold = F.pmod(
        F.xxhash64(F.sort_array(F.array(F.xxhash64("a"), F.xxhash64("b")))),
        F.lit(folds),
    )
    comparison_vector = F.array(*_compare_profiles(F.col("a"), F.col("b")))
    pairs = scratch.finish(
        joined.select(
            *labels.columns, fold.alias("fold"), comparison_vector.alias("outcomes")
        )
    )
    outcomes = pairs.select(
        "*", F.posexplode("outcomes").alias("comparison", "outcome")
    )
    log_odds = F.round(F.max("prior") + F.sum("weight"), 9)
    # Safe to broadcast: one weight per fold and outcome, regardless of the number of pairs.
    return (
        outcomes.join(
            F.broadcast(_fit_match_weights(outcomes)), ["comparison", "outcome", "fold"]
        )
        .groupBy(*labels.columns)
        .agg((1 / (1 + F.exp(-log_odds))).alias("probability"))
    )
