"""Exact top-k inner product search over vectors sorted by norm.

Candidates are range-partitioned into bands by descending norm and queries are hashed into blocks;
each task searches one band for one block. The highest-norm band is searched first to set a score
threshold for each query. Three pruning rules, all based on the Cauchy-Schwarz inequality, then
reduce the work without changing the result:

- a query skips any band whose maximum norm is too small to reach its threshold,
- the scan of a band stops early once the remaining norms are too small,
- a pair is scored only if its partial sum over the leading singular directions, plus the product
  of the two residual norms, reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from letterweave.llm.batches import SLICE_SIZE, apply_to_pairs, flatten_lists, slices
from letterweave.sources.scratch import ScratchDir

BAND_VALUES = 1 << 20
QUERY_BLOCK_ROWS = 2_048
STEP_ROWS = 256
LEADING_ENERGY = 0.85
# Bounds are widened by this fraction of the product of the norms to allow for floating-point error.
SLACK = 1e-9
LARGEST_SCORE = 2**63 - 1


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


@dataclass(frozen=True)
class Rotation:
    """The candidates' right singular vectors as columns, and the number of leading components."""

    basis: np.ndarray
    leading: int

    def bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the leading components and append the residual norm.

        Inner products of the resulting rows are upper bounds on the exact inner products.
        """
        rotated = vectors @ self.basis
        residual = np.linalg.norm(rotated[:, self.leading :], axis=1)
        return np.column_stack([rotated[:, : self.leading], residual])


def _fit_rotation(candidates: DataFrame, width: int, max_norm: float) -> Rotation:
    """Compute the SVD of the candidates' Gram matrix, collecting only ``width**2`` sums."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            for chunk in slices(batch["vector"]):
                scaled = _to_matrix(chunk, width) / (max_norm or 1.0)
                gram += scaled.T @ scaled
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    basis, energy, _ = np.linalg.svd(totals["value"].to_numpy().reshape(width, width))
    n_components = np.searchsorted(np.cumsum(energy), LEADING_ENERGY * energy.sum()) + 1
    return Rotation(basis, int(n_components))


def _exact_scores(left: np.ndarray, right: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, saturating on integer overflow.

    ``reach`` is an upper bound on each score's magnitude, used to find rows that may overflow.
    """
    scores = (left * right).sum(axis=1)
    if scores.dtype.kind == "i":
        for row in np.flatnonzero(reach > LARGEST_SCORE / 2):
            score = left[row].astype(object) @ right[row].astype(object)
            scores[row] = max(-LARGEST_SCORE, min(LARGEST_SCORE, score))
    return scores


def search_band(
    queries: pa.Table, band: pa.Table, rotation: Rotation, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches in a band, pruning any that cannot reach ``floor``."""
    band = band.sort_by([("norm", "descending"), ("id", "ascending")])
    query_vecs, band_vecs = (
        _to_matrix(t["vector"], len(rotation.basis)) for t in (queries, band)
    )
    query_ids = queries["id"].to_numpy()
    band_ids = band["id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    band_norms = band["norm"].to_numpy()
    query_bounds = rotation.bounding(query_vecs)
    band_bounds = rotation.bounding(band_vecs)
    min_scores = queries["floor"].to_numpy().copy()
    rows = np.empty(0, int)
    columns = np.empty(0, int)
    scores = np.empty(0, query_vecs.dtype)

    for start in range(0, len(band), STEP_ROWS):
        max_scores = query_norms * band_norms[start]
        thresholds = min_scores - SLACK * max_scores
        active = np.flatnonzero(max_scores >= thresholds)
        if not active.size:
            break
        bounds = query_bounds[active] @ band_bounds[start : start + STEP_ROWS].T
        i, j = np.nonzero(bounds >= thresholds[active, None])
        pairs = np.column_stack([active[i], start + j])
        pairs = pairs[query_ids[pairs[:, 0]] != band_ids[pairs[:, 1]]]
        chunks = np.array_split(
            pairs.T, 1 + len(pairs) * query_vecs.shape[1] // SLICE_SIZE, axis=1
        )
        new_scores = [
            _exact_scores(query_vecs[i], band_vecs[j], max_scores[i]) for i, j in chunks
        ]

        rows = np.append(rows, pairs[:, 0])
        columns = np.append(columns, pairs[:, 1])
        scores = np.concatenate([scores, *new_scores])
        order = np.lexsort((band_ids[columns], -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth, top_k = order[rank == k - 1], order[rank < k]
        min_scores[rows[kth]] = np.maximum(min_scores[rows[kth]], scores[kth])
        rows = rows[top_k]
        columns = columns[top_k]
        scores = scores[top_k]
    return pa.table(
        {"query_id": query_ids[rows], "match_id": band_ids[columns], "score": scores}
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    """Select id, vector and norm for rows with a non-null id and a finite norm.

    The norm filter also drops vectors with a null or non-finite component.
    """
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.col(vector_column).cast(f"array<{number}>").alias("vector"),
        )
        .withColumn("norm", F.sqrt(squared_norm))
        .filter(F.col("id").isNotNull() & (F.col("norm") < math.inf))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    band_values: int = BAND_VALUES,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``match_id`` and ``score``.

    Matches with the query's own id are excluded, and ties go to the smaller id. Integer vectors
    produce exact integer scores that saturate at 64 bits; other vectors produce doubles.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Duplicate candidates are kept; queries are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored. If either input is empty, no rows
    are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    spark = candidates.sparkSession
    valid = _select_valid_vectors(candidates, id_column, vector_column, dtype)
    count, width, max_norm = valid.agg(
        F.count("*"), F.max(F.size("vector")), F.max("norm")
    ).first()
    if not count:
        return spark.createDataFrame(
            [], f"query_id long, rank int, match_id long, score {dtype}"
        )

    scratch = ScratchDir(spark, "top-k")
    width = max(width, 1)
    ranges = valid.repartitionByRange(
        math.ceil(count * width / band_values), F.desc("norm"), "id"
    )
    bands = scratch.save(
        ranges.withColumn("band", F.spark_partition_id()), last=F.max("band")
    )
    rotation = _fit_rotation(bands.rows, width, max_norm)
    queries_by_id = _select_valid_vectors(
        queries, id_column, vector_column, dtype
    ).groupBy("id")
    queries_by_id = scratch.save(
        queries_by_id.agg(F.min(F.struct("vector", "norm")).alias("query"))
    )
    block = F.pmod(F.xxhash64("id"), F.lit(1 + queries_by_id.count // query_block_rows))
    blocks = queries_by_id.rows.select("id", "query.*", block.alias("block"))

    def search(probes: DataFrame) -> DataFrame:
        tiles = scratch.save(probes.select("band", "block").distinct())
        replicated_bands = bands.rows.join(tiles.for_join(), "band")
        scan = partial(search_band, rotation=rotation, k=k)
        schema = f"query_id long, match_id long, score {dtype}"
        return apply_to_pairs(probes, replicated_bands, ["band", "block"], scan, schema)

    first_pass = scratch.save(
        search(blocks.withColumns({"band": F.lit(0), "floor": F.lit(-math.inf)}))
    )
    min_scores = first_pass.rows.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
    )
    remaining_bands = bands.rows.filter(F.col("band") > 0)
    band_max_norms = scratch.save(
        remaining_bands.groupBy("band").agg(F.max("norm").alias("top"))
    )
    probes = (
        blocks.join(min_scores, "id", "left")
        .fillna(-math.inf, ["floor"])
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
        .withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(bands.metrics["last"])))
        )
        .join(band_max_norms.for_join(), "band")
        .filter(F.col("norm") * F.col("top") * (1 + SLACK) >= F.col("floor"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    )
    ranked = first_pass.rows.unionByName(search(probes)).withColumn("rank", rank)
    top_k = ranked.filter(F.col("rank") <= k)
    return scratch.finish(top_k.select("query_id", "rank", "match_id", "score"))
