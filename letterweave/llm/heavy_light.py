"""Candidate generation for a set similarity join, using a size-aware overlap join on prefixes.

Sort all shingles by ascending frequency. If two sets share ``n`` shingles, the first two of those
appear in both prefixes, where a prefix is the set without its last ``n - 2`` shingles. So it is
enough to find the prefixes that overlap in two shingles, following Deng, Tao and Li (SIGMOD 2018):

- a light set (short prefix) enumerates its two-element subsets and matches the light sets that
  share one of them;
- a heavy set scans the inverted list of each shingle in its prefix and matches the sets that
  appear at least twice.

The boundary between light and heavy is chosen to minimise the estimated cost.

Similar sets are grouped into blocks of 64. Inverted lists and candidates store a block id and a
bitmask of its members, so individual pairs are never materialised as rows.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.operators.shuffles import skew_join
from letterweave.sources.scratch import ScratchDir

SLOT_BITS = 6
BLOCK_SLOTS = 1 << SLOT_BITS
SLOT_SHINGLES = 16_384
SIGNATURE_SHINGLES = 4
# A prefix of this length has half a million subsets, so longer ones are always treated as heavy.
LONGEST_LIGHT_PREFIX = 1_024


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to meet the threshold."""
    ceil_numerator = (
        size.cast("bigint") * threshold.numerator + threshold.denominator - 1
    )
    return F.call_function("div", ceil_numerator, F.lit(threshold.denominator)).cast(
        "int"
    )


def _compact_positions(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Remove the position gaps between sorted range partitions so that blocks are full."""
    ranges = sets.groupBy("range").agg(
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("slots")).alias("stop"),
    )
    cumulative_slots = F.sum(F.col("stop") - F.col("start")).over(
        Window.orderBy("range")
    )
    shifts = scratch.save(
        ranges.select("range", (cumulative_slots - F.col("stop")).alias("shift"))
    )
    return (
        sets.join(shifts.for_join(), "range")
        .withColumn("position", F.col("position") + F.col("shift"))
        .withColumn("block", F.shiftright("position", SLOT_BITS))
        .drop("range", "slots", "shift")
    )


def assign_blocks(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Assign ``position``, ``block`` and ``prefix`` to sets with enough shared shingles to match.

    ``ranked`` lists the (frequency, shingle) pairs a set shares with others, rarest first. Sets are
    sorted by the smallest hashes among their most frequent shingles, which near-duplicates have in
    common. Very large sets occupy several slots to limit the number of shingles per block.
    """
    min_overlap = min_required_overlap(F.col("size"), threshold)
    n_shared = F.size("ranked")
    most_frequent = F.slice("ranked.shingle", -min_overlap, min_overlap)
    n_slots = F.least(F.ceil(n_shared / SLOT_SHINGLES), F.lit(BLOCK_SLOTS))
    ordered = (
        sets.filter(n_shared >= min_overlap)
        .withColumn(
            "signature", F.slice(F.sort_array(most_frequent), 1, SIGNATURE_SHINGLES)
        )
        .orderBy("signature", "set_id")
        .withColumn("slot", F.explode(F.sequence(F.lit(1), n_slots)))
        .withColumn("position", F.monotonically_increasing_id())
        .filter(F.col("slot") == 1)
        .withColumns({"range": F.spark_partition_id(), "slots": n_slots})
        .withColumn("prefix", F.slice("ranked", 1, n_shared - min_overlap + 2))
        .withColumn("shared", F.col("ranked.shingle"))
        .drop("ranked", "signature", "slot")
    )
    return _compact_positions(scratch.save(ordered).rows, scratch)


def cheapest_boundary(sets: DataFrame) -> int:
    """Return the maximum prefix length for light sets that minimises the estimated cost.

    Cost is the number of sets visited. A scan visits every set containing each shingle. A subset is
    assumed to visit every set containing its rarer shingle, because similar texts share shingles
    in runs rather than independently.
    """
    length = F.size("prefix")
    shingle_savings = F.transform(
        "prefix.frequency", lambda freq, i: freq * (i + 2 - length)
    )
    set_saving = F.aggregate(shingle_savings, F.lit(0.0), lambda acc, x: acc + x)
    savings_by_length = sorted(
        sets.filter(length <= LONGEST_LIGHT_PREFIX)
        .groupBy(length.alias("length"))
        .agg(F.sum(set_saving).alias("saving"))
        .collect()
    )
    cumulative_savings = accumulate(row.saving for row in savings_by_length)
    return max(
        [(0.0, 0), *zip(cumulative_savings, (row.length for row in savings_by_length))]
    )[1]


def _shift_to_slot(bits: int) -> Column:
    slot = (F.col("position") % BLOCK_SLOTS).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), slot)


def _probe(postings: DataFrame, is_probing: Column, threshold: Fraction) -> DataFrame:
    """Find the sets sharing each ``key`` of each probing set, as one ``mask`` per block.

    When both sets are probing, only the later one emits the match. Blocks whose sets are all too
    small or too large are skipped.
    """
    inverted_index = postings.groupBy("key", "block").agg(
        F.bit_or(_shift_to_slot(1)).alias("members"),
        F.bit_or(F.when(is_probing, 0).otherwise(_shift_to_slot(1))).alias("passive"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    probes = postings.filter(is_probing).select(
        "key", "position", "size", F.col("block").alias("home")
    )
    preceding_mask = (
        F.when(F.col("block") < F.col("home"), -1)
        .when(F.col("block") == F.col("home"), F.bitwise_not(_shift_to_slot(-1)))
        .otherwise(0)
    )
    mask = F.col("members").bitwiseAND(preceding_mask).bitwiseOR(F.col("passive"))
    return (
        skew_join(probes, inverted_index, ["key"])
        .filter(F.col("largest") >= min_required_overlap(F.col("size"), threshold))
        .filter(F.col("size") >= min_required_overlap(F.col("smallest"), threshold))
        .filter(mask != 0)
        .select("position", "size", "block", mask.alias("mask"))
    )


def _bits_seen_twice(masks: Column) -> Column:
    def merge_mask(acc: Column, mask: Column) -> Column:
        return F.array(
            acc[0].bitwiseOR(mask), acc[1].bitwiseOR(acc[0].bitwiseAND(mask))
        )

    return F.aggregate(masks, F.lit([0, 0]).cast("array<bigint>"), merge_mask)[1]


def candidates(sets: DataFrame, boundary: int, threshold: Fraction) -> DataFrame:
    """Return a ``mask`` of candidate matches for each set (``position``, ``size``) and ``block``.

    Every pair that could meet the threshold appears exactly once. A set small enough to match on a
    single shingle is always light, and also pairs each shingle with itself.
    """
    needs_one_shingle = min_required_overlap(F.col("size"), threshold) == 1
    sets = sets.select(
        "position",
        "block",
        "size",
        F.col("prefix.shingle").alias("prefix"),
        (needs_one_shingle | (F.size("prefix") <= boundary)).alias("is_light"),
    )
    group_keys = ["position", "size", "block"]

    prefix_tail = F.slice(
        "prefix",
        F.col("index") + F.when(needs_one_shingle, 1).otherwise(2),
        F.size("prefix"),
    )
    subsets = (
        sets.filter("is_light")
        .select("*", F.posexplode("prefix").alias("index", "first"))
        .withColumn("second", F.explode(prefix_tail))
        .withColumn("key", F.xxhash64("first", "second"))
    )
    light = _probe(subsets, F.col("is_light"), threshold).groupBy(*group_keys)
    postings = sets.withColumn("key", F.explode("prefix"))
    heavy = _probe(postings, ~F.col("is_light"), threshold).groupBy(*group_keys)
    return light.agg(F.bit_or("mask").alias("mask")).unionByName(
        heavy.agg(_bits_seen_twice(F.collect_list("mask")).alias("mask")).filter(
            F.col("mask") != 0
        )
    )
