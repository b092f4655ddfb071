"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Prune documents that have too many unique shingles to match any other document.
2. Deduplicate the remaining shingle sets, so exact duplicates add no further cost.
3. Generate candidate pairs among the distinct sets with ``heavy_light``.
4. Verify each set against a whole block of candidates at once. Tasks return link counts and
   a spanning forest instead of materialising pairs.
5. Merge the forests into connected components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letterweave.graph.components import component_labels
from letterweave.llm import heavy_light
from letterweave.llm.batches import apply_to_pairs, flatten_lists
from letterweave.llm.heavy_light import BLOCK_SLOTS, SLOT_BITS, min_required_overlap
from letterweave.llm.shingles import shingle_set
from letterweave.operators.shuffles import lookup, salted_lookup
from letterweave.sources.scratch import Saved, ScratchDir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of probe-side shingles per task. Each set counts as at least 64 shingles.
TASK_SHINGLES = 2_000_000


def _find_isolated_docs(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the ``id`` and ``size`` of documents that are guaranteed to have no match.

    In a document with a match, at most a fraction ``1 - threshold`` of the shingles occur nowhere
    else. Exceeding that limit within part of the hash range rules out a match, so only that part
    is counted. Documents that cannot be pruned this way go through the full join.
    """
    max_hash = -(2**63) + int(min(2 * (1 - threshold), 1) * (2**64 - 1))
    sets = texts.select("id", shingle_set("text", width).alias("set"))
    shingles = sets.select(
        "id", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    isolated = (
        shingles.filter(F.col("shingle") <= max_hash)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("id", "size")
        .count()
        .filter(
            F.col("size") - F.col("count")
            < min_required_overlap(F.col("size"), threshold)
        )
    )
    duplicate_ids = texts.groupBy("id").count().filter(F.col("count") > 1)
    return lookup(isolated.drop("count"), duplicate_ids, ["id"], "anti")


def _rank_shingles(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Collect the shingles each set shares with other sets into ``ranked``, rarest first."""
    shingles = sets.select(
        "set_id",
        "copies",
        F.size("set").alias("size"),
        F.explode("set").alias("shingle"),
    )
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared = scratch.save(counts.filter(F.col("frequency") > 1))
    return (
        salted_lookup(shingles, shared, ["shingle"], "frequency", spread=["set_id"])
        .groupBy("set_id", "copies", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "ranked"
            )
        )
    )


def _unpack_masks(masks: np.ndarray) -> np.ndarray:
    return np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(
        -1, BLOCK_SLOTS
    )


def _count_overlaps(
    visitors: pa.Table, members: pa.Table, slots: np.ndarray
) -> np.ndarray:
    """Count the shingles that each probe set in ``visitors`` shares with each block member."""
    shingles, offsets = flatten_lists(members["shared"])
    block_shingles, index = np.unique(shingles, return_inverse=True)
    member_masks = np.zeros(len(block_shingles), np.int64)
    np.bitwise_or.at(member_masks, index, np.repeat(1 << slots, np.diff(offsets)))

    shingles, offsets = flatten_lists(visitors["shared"])
    index = np.minimum(
        np.searchsorted(block_shingles, shingles), len(block_shingles) - 1
    )
    masks = np.where(block_shingles[index] == shingles, member_masks[index], 0)
    counts = [
        _unpack_masks(masks[a:b]).sum(axis=0, dtype=np.int64)
        for a, b in pairwise(offsets)
    ]
    return np.array(counts, np.int64).reshape(-1, BLOCK_SLOTS)[:, slots]


def _compare_with_block(
    visitors: pa.Table, members: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return each matched set's linked document count and component ``anchor`` in this block."""

    def get_arrays(name: str) -> tuple[np.ndarray, np.ndarray]:
        return visitors[name].to_numpy().astype(np.int64), members[
            name
        ].to_numpy().astype(np.int64)

    (visitor_sizes, member_sizes), positions = get_arrays("size"), get_arrays(
        "position"
    )
    slots = positions[1] % BLOCK_SLOTS
    overlap = _count_overlaps(visitors, members, slots)
    union = visitor_sizes[:, None] + member_sizes - overlap
    is_candidate = _unpack_masks(visitors["mask"].to_numpy())[:, slots] == 1
    linked = is_candidate & (
        overlap * threshold.denominator >= union * threshold.numerator
    )

    reachable = (linked.T @ linked) | np.eye(len(members), dtype=bool)
    for _ in range(SLOT_BITS):
        reachable = reachable @ reachable
    anchors = positions[1][reachable.argmax(axis=1)]
    visitor_copies, member_copies = get_arrays("copies")
    links = np.concatenate([linked @ member_copies, visitor_copies @ linked])
    anchors = np.concatenate([anchors[linked.argmax(axis=1)], anchors])
    result = pa.table(
        {"position": np.concatenate(positions), "links": links, "anchor": anchors}
    )
    return result.filter(links > 0)


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Compare each set with its candidates, replicating hot blocks across tasks to limit skew."""
    load = F.sum(F.greatest("size", F.lit(BLOCK_SLOTS)))
    shards = scratch.save(
        candidates.groupBy("block").agg(
            F.ceil(load / TASK_SHINGLES).alias("shards"), F.count("*").alias("visits")
        )
    )
    visitors = (
        salted_lookup(candidates, shards, ["block"], "visits", spread=["position"])
        .withColumn("shard", F.pmod(F.xxhash64("position"), F.col("shards")))
        .join(sets.select("position", "copies", "shared"), "position")
    )
    shard_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1))
    members = sets.join(shards.for_join(), "block").select(
        "block", "position", "size", "copies", "shared", shard_ids.alias("shard")
    )
    compare = partial(_compare_with_block, threshold=threshold)
    output_schema = "position long, links long, anchor long"
    return apply_to_pairs(visitors, members, ["block", "shard"], compare, output_schema)


def _link_sets(
    sets: DataFrame, threshold: Fraction, boundary: int | None, scratch: ScratchDir
) -> Saved:
    """Return ``component_id`` and ``links`` to other sets' documents per matched ``set_id``."""
    blocked_sets = heavy_light.assign_blocks(
        _rank_shingles(sets, scratch), threshold, scratch
    )
    if boundary is None:
        boundary = heavy_light.cheapest_boundary(blocked_sets)
    candidates = scratch.save(heavy_light.candidates(blocked_sets, boundary, threshold))
    matches = scratch.save(
        _verify_candidates(candidates.rows, blocked_sets, threshold, scratch)
    ).rows

    vertices = (
        matches.groupBy("position")
        .agg(F.sum("links").alias("links"))
        .join(blocked_sets.select("position", "set_id"), "position")
        .join(sets.select("set_id", "first_id"), "set_id")
        .withColumnRenamed("position", "id")
    )
    edges = matches.select(F.col("position").alias("src"), F.col("anchor").alias("dst"))
    labelled = scratch.save(component_labels(vertices, edges, scratch)).rows
    components = scratch.save(
        labelled.groupBy("label").agg(
            F.min("first_id").alias("least"), F.count("*").alias("sets")
        )
    )
    joined = salted_lookup(labelled, components, ["label"], "sets", spread=["set_id"])
    return scratch.save(
        joined.select("set_id", "links", F.col("least").alias("component_id"))
    )


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of each row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``, using integer arithmetic. ``n_links`` counts the other rows linked to a
    row, and ``component_id`` is the smallest id in its connected component, including its own.
    No link is missed; shingles are identified by 64-bit hashes. ``boundary`` overrides the choice
    between enumerating and scanning, which affects the cost but never the result.

    Null and blank texts have no shingles and no links. Duplicate rows link to each other. Null ids
    are skipped when choosing ``component_id``, so it is null only if all ids in the component are.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    scratch = ScratchDir(docs.sparkSession, "jaccard-join")
    texts = docs.select(id_column, text_column).toDF("id", "text")
    isolated = scratch.save(_find_isolated_docs(texts, width, ratio))

    remaining = lookup(texts, isolated.for_join(), ["id"], "anti")
    digest = F.struct(
        F.xxhash64("set").alias("low"), F.xxhash64(F.lit(1), "set").alias("high")
    )
    shingled = remaining.select("id", shingle_set("text", width).alias("set"))
    doc_sets = scratch.save(
        shingled.withColumns({"digest": digest, "size": F.size("set")})
    ).rows
    distinct_sets = scratch.save(
        doc_sets.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.first("set"), F.count("*"), F.min("id"))
        .toDF("digest", "set", "copies", "first_id")
        .withColumn("set_id", F.monotonically_increasing_id())
    ).rows

    linked = _link_sets(distinct_sets, ratio, boundary, scratch)
    set_results = scratch.save(
        distinct_sets.join(linked.for_join(), "set_id", "left").select(
            "digest",
            "copies",
            F.coalesce("component_id", "first_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    joined = salted_lookup(
        doc_sets.drop("set"), set_results, ["digest"], "copies", ["id"], "left"
    )
    return scratch.finish(
        joined.unionByName(isolated.rows, allowMissingColumns=True).select(
            F.col("id").alias(id_column),
            F.col("size").cast("bigint").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``jaccard_components`` component.

    Null ids sort first. Rows are keyed by id and text, so exactly one copy of a duplicate row is
    kept. Texts without words match nothing, so they are kept for every id.
    """
    key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content")
    )
    keyed = docs.select(F.struct("*"), key, text_column).toDF("row", "key", "text")
    linked = jaccard_components(keyed, width, threshold, id_column="key").filter(
        "n_links > 0"
    )
    is_canonical = F.col("key") == F.col("component_id")
    duplicate_keys = linked.groupBy("key", is_canonical.alias("stays")).count()
    scratch = ScratchDir(docs.sparkSession, "near-duplicates")
    duplicate_keys = scratch.save(
        duplicate_keys.filter(~F.col("stays") | (F.col("count") > 1)),
        repeated=F.count_if("stays"),
    )

    flagged = lookup(keyed.drop("text"), duplicate_keys.for_join(), ["key"], "left")
    unique_docs = flagged.filter(F.col("stays").isNull()).select("row.*")
    if not duplicate_keys.metrics["repeated"]:
        return unique_docs
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        flagged.filter("stays")
        .withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
    )
    return unique_docs.union(deduplicated.select("row.*"))
