"""Exact deduplication by sorting the corpus on its normalised content.

The corpus is range-partitioned on sampled boundaries, Spark's external sort orders each partition
by the full normalised bytes, and each row is compared in full with the previous row. Equality never
relies on a hash.

The partition key holds a text's leading bytes, its hash and the row's rank instead of the full
text. This keeps the sample small and lets a duplicate group of any size span many partitions. Runs
of equal texts that may cross a partition or batch boundary are merged afterwards, using one row
per run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterweave.llm.batches import use_small_batches
from letterweave.llm.text import empty_if_null, without_white_space
from letterweave.operators.shuffles import lookup, salted_lookup
from letterweave.sources.scratch import ScratchDir

SPLITTER_BYTES = 48


def _is_batch_boundary(batch: pa.RecordBatch) -> np.ndarray:
    """Flag the rows that sort first or last in the batch, by content or by partition key."""
    prefixes = batch["leading"]
    hashes = batch["hash"].to_numpy()
    is_boundary = np.zeros(len(batch), bool)
    for edge_idx, min_or_max in ((0, np.min), (len(batch) - 1, np.max)):
        same_prefix = pc.equal(prefixes, prefixes[edge_idx]).to_numpy(
            zero_copy_only=False
        )
        is_boundary |= same_prefix & (hashes == min_or_max(hashes[same_prefix]))
        is_boundary[edge_idx] = True
    return is_boundary


def _compare_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Annotate each row with its run of equal texts.

    Only runs on a batch boundary get a ``number``, and only their first row retains ``content``.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_head = np.concatenate([[True], differs])
        run_ids = np.cumsum(is_head) - 1
        head_idx = np.flatnonzero(is_head)[run_ids]
        in_boundary_run = np.isin(run_ids, run_ids[_is_batch_boundary(batch)])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "rank": batch["rank"].take(head_idx),
                "number": batch["number"].take(
                    pa.array(head_idx, mask=~in_boundary_run)
                ),
                "content": content.take(
                    pa.array(head_idx, mask=~(in_boundary_run & is_head))
                ),
                "size": np.bincount(run_ids)[run_ids],
                "is_head": is_head,
            }
        )


def _sort_by_content(
    df: DataFrame, content: Column, output_columns: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows by content, which is recomputed to avoid shuffling it."""
    keyed = df.withColumn("content", content).select(
        "row",
        "rank",
        F.substring("content", 1, SPLITTER_BYTES).alias("leading"),
        F.xxhash64("content").alias("hash"),
    )
    row = F.struct(*(F.col("row")[name].alias(name) for name in output_columns))
    return (
        keyed.repartitionByRange("leading", "hash", "rank")
        .withColumn("content", content)
        .sortWithinPartitions("content", "rank")
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("row", row.withField("text_sha256", F.sha2("content", 256)))
    )


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer: Sequence[Column] = (),
    columns: Sequence[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``columns`` plus ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Among rows with equal normalised text, the one with the smallest ``prefer`` values is kept, with
    ties broken by the smallest id. ``text_sha256`` is the digest of the normalised text.

    Null text is treated as empty, and null ids sort first. Identical rows are all counted, and
    exactly one of them is kept. All input columns are returned by default, but added columns
    replace any with the same name. Empty input returns no rows.
    """
    scratch = ScratchDir(docs.sparkSession, "exact-dedup")
    use_small_batches(docs.sparkSession)
    sort_keys = (value.alias(f"by_{n}") for n, value in enumerate(prefer))
    rank = F.struct(*sort_keys, F.col(id_column).alias("id"))
    ranked = docs.select(F.struct("*").alias("row"), rank.alias("rank"))
    content = normalise(empty_if_null(F.col("row")[text_column])).cast("binary")
    ordered = _sort_by_content(ranked, content, columns or docs.columns)
    schema = StructType(
        [ordered.schema[name] for name in ("row", "rank", "number", "content")]
    )
    schema = schema.toNullable().add("size", "long").add("is_head", "boolean")
    runs = scratch.save(ordered.mapInArrow(_compare_adjacent_rows, schema)).rows

    boundary_runs = runs.filter(F.col("content").isNotNull())
    groups = scratch.save(
        boundary_runs.groupBy("content").agg(
            F.min(F.struct("rank", "number")).alias("first"),
            F.sum("size").alias("total"),
            F.count("*").alias("pieces"),
        )
    )
    run_keys = boundary_runs.select("content", "number")
    run_to_group = salted_lookup(
        run_keys, groups, ["content"], "pieces", spread=["number"]
    )
    run_to_group = scratch.save(run_to_group.select("number", "first", "total"))
    scratch.discard(groups)

    def add_dedup_columns(
        df: DataFrame, keep_id: str, group_size: str, is_kept: Column
    ) -> DataFrame:
        row = F.col("row").withField("keep_id", F.col(keep_id))
        row = row.withField("group_size", F.col(group_size)).withField("kept", is_kept)
        return df.select(row.alias("row")).select("row.*")

    interior_rows = runs.filter(F.col("number").isNull())
    boundary_rows = lookup(
        runs.filter(F.col("number").isNotNull()), run_to_group.for_join(), ["number"]
    )
    is_group_head = F.col("is_head") & (F.col("number") == F.col("first.number"))
    return add_dedup_columns(interior_rows, "rank.id", "size", F.col("is_head")).union(
        add_dedup_columns(boundary_rows, "first.rank.id", "total", is_group_head)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer: Sequence[Column] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with their original columns."""
    other_columns = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != text_column)
    )
    wrapped = docs.select(
        id_column, text_column, other_columns, F.struct(F.lit(0), *prefer)
    )
    marked = mark_exact_duplicates(
        wrapped.toDF("doc_id", "text", "others", "preference"),
        normalise,
        prefer=[F.col("preference")],
        columns=["text", "others"],
    )
    original_columns = (
        (F.col("text") if name == text_column else F.col("others")[name]).alias(name)
        for name in docs.columns
    )
    return marked.filter("kept").select(*original_columns)
