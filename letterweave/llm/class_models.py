"""The ordinary and toxic language models, stored as Spark tables of unpruned n-gram counts.

1. The distinct words of the texts are hash-partitioned into blocks.
2. Each block looks up its n-grams in the sharded count tables and sums log-probabilities per word.
3. Word log-likelihoods are summed per text. Scores for the most frequent words are broadcast to
   the tasks, and the rest are joined.

The size settings below affect only performance, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.llm import kneser_ney
from letterweave.llm.batches import (
    apply_to_pairs,
    flatten_lists,
    list_array,
    release_memory,
    slices,
    use_small_batches,
)
from letterweave.llm.kneser_ney import (
    LOW_BYTES,
    ORDER,
    TIERS,
    TextNgrams,
    WordNgrams,
    split_normalised_words,
)
from letterweave.operators.shuffles import lookup
from letterweave.sources.schemas import INTEGER, schema_of
from letterweave.sources.scratch import Saved, ScratchDir

FOLDS = 3
# A text is scored without the counts of its own fold. This sentinel fold excludes no counts.
NO_FOLD = FOLDS
# Training texts are grouped into one cell per (fold, class) pair.
CELLS = 2 * FOLDS
# Target number of n-grams per block of words, or per shard including its lookup requests.
GROUP_NGRAMS = 200_000
# Every block looks up the same few short n-grams, so their tables are replicated to avoid skew.
BLOCKS_PER_COPY = 256
SENT_WORDS_BYTES = 6 << 20
# Multiples of this value sum exactly, so results do not depend on summation order.
PRECISION = 2.0**-30
CLASSES = ("ordinary", "toxic")
COUNTS = schema_of(ngram=INTEGER, cell=INTEGER, occurrences=INTEGER, documents=INTEGER)
MEASURES = [
    (name, cell) for name in ("occurrences", "documents") for cell in range(CELLS)
]
ADDRESS = "fold long, block long, tier long, shard long"


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in range(CELLS):
            for texts in slices(batch["text"].filter(batch["cell"].to_numpy() == cell)):
                text_ngrams = TextNgrams(texts)
                cells = np.full(len(text_ngrams.ngrams), cell)
                doc_counts = text_ngrams.documents()
                columns = [
                    text_ngrams.ngrams,
                    cells,
                    text_ngrams.occurrences(),
                    doc_counts,
                ]
                yield pa.record_batch(columns, COUNTS.names).filter(doc_counts > 0)
        release_memory()


def _last_bytes(ngram: Column, count: Column) -> Column:
    return ngram.bitwiseAND(
        F.array(*(F.lit(mask) for mask in LOW_BYTES.tolist()))[count]
    )


def _count_continuations(counts: DataFrame) -> DataFrame:
    """Count the distinct bytes preceding each lower-tier n-gram, holding out each fold in turn."""
    ngram, tier = F.col("ngram"), F.col("tier")
    seen = (
        F.col(f"documents_{2 * n}") + F.col(f"documents_{2 * n + 1}") > 0
        for n in range(FOLDS)
    )
    fold_mask = sum(
        is_seen.cast("int") * (1 << fold) for fold, is_seen in enumerate(seen)
    )
    out_of_fold_counts = (
        F.count_if(F.col("folds") != 1 << fold) for fold in range(NO_FOLD + 1)
    )
    return (
        counts.withColumn(
            "tier", F.explode(F.lit([order for order in TIERS if order < ORDER]))
        )
        .groupBy("tier", _last_bytes(ngram, tier + 1).alias("ngram"))
        .agg(F.bit_or(fold_mask).alias("folds"))
        .groupBy("tier", _last_bytes(ngram, tier).alias("ngram"))
        .agg(F.array(*out_of_fold_counts).alias("counts"))
    )


def _shard(context: Column | np.ndarray, shards: int) -> Column | np.ndarray:
    """Hash a context of up to four bytes to a shard id, identically in Spark and NumPy."""
    return context * 950_706_376 % (2**31 - 1) % shards


def _partition_suffixes(
    ngrams: np.ndarray, tier: int, shards: int
) -> tuple[np.ndarray, ...]:
    """Return distinct suffixes sorted by shard, their shard ids, and each n-gram's suffix index."""
    suffixes, inverse = np.unique(ngrams & LOW_BYTES[tier], return_inverse=True)
    shard_ids = _shard((suffixes >> 8) & LOW_BYTES[TIERS[tier] - 1], shards)
    sort_order = np.argsort(shard_ids, kind="stable")
    return suffixes[sort_order], shard_ids[sort_order], np.argsort(sort_order)[inverse]


def _build_lookup_requests(
    ngrams: np.ndarray, fold: int, block: int, shards: int
) -> pa.Table:
    tables = []
    for tier in TIERS:
        suffixes, shard_ids, _ = _partition_suffixes(ngrams, tier, shards)
        shard_ids, sizes = np.unique(shard_ids, return_counts=True)
        key_columns = (np.full(len(shard_ids), value) for value in (fold, block, tier))
        columns = [*key_columns, shard_ids, list_array(suffixes, sizes)]
        tables.append(pa.table(columns, ["fold", "block", "tier", "shard", "ngrams"]))
    return pa.concat_tables(tables)


def _resolve_lookup_requests(
    questions: pa.Table, shard: pa.Table, totals: np.ndarray
) -> pa.Table:
    """Replace the ``ngrams`` of each lookup request with their interpolation ``steps``."""
    responses = questions.drop_columns(["ngrams", "copy"])
    if not len(questions):
        return responses.append_column("steps", pa.array([], pa.list_(pa.float64())))
    tier = questions["tier"][0].as_py()
    shard = shard.sort_by("ngram")
    ngrams = shard["ngram"].to_numpy()
    counts = flatten_lists(shard["counts"])[0]
    folds, tables = questions["fold"].to_numpy(), []
    for fold in np.unique(folds):
        requested, offsets = flatten_lists(questions["ngrams"].filter(folds == fold))
        lookup_keys, inverse = np.unique(requested, return_inverse=True)
        if tier == ORDER:
            is_train = np.arange(FOLDS) != fold
            sums = (
                counts.reshape(-1, 2, FOLDS, 2)[:, :, is_train]
                .sum(axis=2)
                .swapaxes(0, 1)
            )
            steps = kneser_ney.top_tier_steps(
                ngrams, *sums, totals[is_train].sum(axis=0), lookup_keys
            )
        else:
            continuations = counts.reshape(-1, NO_FOLD + 1)[:, fold]
            steps = kneser_ney.shared_interpolation_step(
                ngrams, continuations, tier, lookup_keys
            )
        parts = [
            steps[:, indices].ravel() for indices in np.split(inverse, offsets[1:-1])
        ]
        packed = list_array(np.concatenate(parts), np.diff(offsets) * len(steps))
        tables.append(responses.filter(folds == fold).append_column("steps", packed))
    release_memory()
    return pa.concat_tables(tables)


def _compute_probabilities(
    ngrams: np.ndarray, answers: pa.Table, shards: int
) -> np.ndarray:
    steps = {}
    for tier in TIERS:
        _, shard_ids, suffix_idx = _partition_suffixes(ngrams, tier, shards)
        tier_responses = answers.filter(answers["tier"].to_numpy() == tier).sort_by(
            "shard"
        )
        values, offsets = flatten_lists(tier_responses["steps"])
        parts = zip(
            np.split(values, offsets[1:-1]), np.unique(shard_ids, return_counts=True)[1]
        )
        steps[tier] = np.hstack([part.reshape(-1, size) for part, size in parts])[
            :, suffix_idx
        ]
    return kneser_ney.interpolate(steps)


def _sum_word_likelihoods(words: pa.Table, answers: pa.Table, shards: int) -> pa.Table:
    word_ngrams = WordNgrams(words["word"].to_pylist())
    for name, log_probs in zip(
        CLASSES, np.log(_compute_probabilities(word_ngrams.ngrams, answers, shards))
    ):
        words = words.append_column(
            name, [np.round(word_ngrams.totals(log_probs) / PRECISION) * PRECISION]
        )
    release_memory()
    return words.drop_columns("block")


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            rows = batch.filter(folds == fold)
            for texts in slices(rows["text"]):
                yield fold, rows[: len(texts)]
                rows = rows[len(texts) :]
        release_memory()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, rows in _split_by_fold(batches):
        vocabulary, word_ids, _ = split_normalised_words(rows["text"])
        counts = np.bincount(word_ids, minlength=len(vocabulary))
        columns = [
            np.full(len(counts), fold),
            pa.array(vocabulary, pa.binary()),
            counts,
        ]
        yield pa.record_batch(columns, ["fold", "word", "uses"]).filter(counts > 0)


def _sum_broadcast_words(
    batches: Iterator[pa.RecordBatch], sent: list[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``length``, summed broadcast scores, and unmatched words (``others``)."""
    for fold, rows in _split_by_fold(batches):
        vocabulary, word_ids, text_ids = split_normalised_words(rows["text"])
        vocabulary = pa.array(vocabulary, pa.binary())
        lookup_idx = (
            pc.index_in(vocabulary, sent[fold]["word"]).fill_null(-1).to_numpy()
        )
        values = {
            name: np.append(sent[fold][name].to_numpy(), 0.0)[lookup_idx]
            for name in CLASSES
        }
        values["length"] = pc.binary_length(vocabulary).to_numpy() + 1
        sums = {
            name: np.bincount(text_ids, word_values[word_ids], len(rows)).astype(float)
            for name, word_values in values.items()
        }
        is_unmatched = lookup_idx[word_ids] < 0
        sizes = np.bincount(text_ids[is_unmatched], minlength=len(rows))
        unmatched = list_array(vocabulary.take(word_ids[is_unmatched]), sizes)
        yield pa.record_batch(
            {"key": rows["key"], "fold": rows["fold"], **sums, "others": unmatched}
        )


def _most_frequent_words(words: DataFrame) -> list[pa.Table]:
    """Collect the most frequent words per fold, up to about ``SENT_WORDS_BYTES`` in total."""
    sizes = words.groupBy("magnitude").agg(F.sum(F.length("word") + 20)).collect()
    remaining_bytes = sum(size for _, size in sizes)
    cutoff = -1
    for magnitude, size in sorted(sizes):
        if remaining_bytes > SENT_WORDS_BYTES:
            remaining_bytes = remaining_bytes - size
            cutoff = magnitude
    frequent = words.filter(F.col("magnitude") > cutoff).drop("magnitude").toArrow()
    return [
        frequent.filter(pc.field("fold") == n).drop_columns("fold")
        for n in range(NO_FOLD + 1)
    ]


@dataclass(frozen=True)
class ClassModels:
    """N-gram occurrence and document counts per cell, plus lower-tier continuation counts."""

    counts: Saved
    continuations: Saved

    @classmethod
    def fit(cls, examples: DataFrame, scratch: ScratchDir) -> ClassModels:
        """Count the n-grams in ``text`` per ``cell`` and save the tables to ``scratch``."""
        use_small_batches(examples.sparkSession)
        sums = (
            F.sum(F.when(F.col("cell") == cell, F.col(name)).otherwise(0)).alias(
                f"{name}_{cell}"
            )
            for name, cell in MEASURES
        )
        totals = {
            f"total_{n}": F.zeroifnull(F.sum(f"documents_{n}")) for n in range(CELLS)
        }
        partial_counts = examples.mapInArrow(_count_ngrams, COUNTS)
        counts = scratch.save(partial_counts.groupBy("ngram").agg(*sums), **totals)
        return cls(counts, scratch.save(_count_continuations(counts.rows)))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last byte given the preceding bytes."""
        requests = self.counts.rows.sparkSession.createDataFrame(
            _build_lookup_requests(ngrams, NO_FOLD, 0, 1)
        )
        return _compute_probabilities(
            ngrams, self._answers(requests, 1, 1).toArrow(), 1
        )

    def log_likelihoods(self, texts: DataFrame, scratch: ScratchDir) -> Saved:
        """Compute the ``ordinary`` and ``toxic`` log-likelihood per byte for each ``key``.

        Both are null for texts without words. A key identifies one ``text`` and ``fold``, and may
        appear in multiple rows.
        """
        use_small_batches(texts.sparkSession)
        texts = texts.select("key", F.col("fold").cast("bigint").alias("fold"), "text")
        word_scores = self._score_words(texts.drop("key"), scratch)
        output_schema = (
            f"key {texts.schema['key'].dataType.simpleString()}, fold long, "
            "ordinary double, toxic double, length double, others array<binary>"
        )
        sum_broadcast = partial(
            _sum_broadcast_words, sent=_most_frequent_words(word_scores.rows)
        )
        partial_sums = scratch.save(texts.mapInArrow(sum_broadcast, output_schema))
        unmatched = partial_sums.rows.select(
            "key", "fold", F.explode("others").alias("word")
        )
        joined = lookup(
            unmatched, word_scores.rows.hint("merge"), ["fold", "word"]
        ).select("key", *CLASSES)
        terms = partial_sums.rows.drop("fold", "others").unionByName(
            joined, allowMissingColumns=True
        )
        means = (
            F.try_divide(F.sum(name), F.sum("length")).alias(name) for name in CLASSES
        )
        result = scratch.save(terms.groupBy("key").agg(*means))
        scratch.discard(word_scores, partial_sums)
        return result

    def _score_words(self, texts: DataFrame, scratch: ScratchDir) -> Saved:
        """Compute both log-likelihoods and ``magnitude`` (floored log2 count) per fold and word."""
        word_counts = texts.mapInArrow(
            _count_words, "fold long, word binary, uses long"
        )
        vocabulary = scratch.save(
            word_counts.groupBy("fold", "word").agg(
                F.floor(F.log2(F.sum("uses"))).alias("magnitude")
            ),
            ngrams=F.zeroifnull(F.sum(F.length("word") + 1)),
        )
        blocks = vocabulary.metrics["ngrams"] // GROUP_NGRAMS + 1
        shards = blocks + self.counts.count // GROUP_NGRAMS

        def build_block_requests(words: pa.Table) -> pa.Table:
            ngrams = WordNgrams(words["word"].to_pylist()).ngrams
            return _build_lookup_requests(
                ngrams, words["fold"][0].as_py(), words["block"][0].as_py(), shards
            )

        group_keys = ["fold", "block"]
        words = vocabulary.rows.withColumn(
            "block", F.pmod(F.xxhash64("word"), F.lit(blocks))
        )
        requests = words.groupBy(*group_keys).applyInArrow(
            build_block_requests, f"{ADDRESS}, ngrams array<long>"
        )
        responses = self._answers(requests, blocks, shards)
        output_schema = (
            "fold long, word binary, magnitude long, ordinary double, toxic double"
        )
        score_block = partial(_sum_word_likelihoods, shards=shards)
        scored = scratch.save(
            apply_to_pairs(words, responses, group_keys, score_block, output_schema)
        )
        scratch.discard(vocabulary)
        return scored

    def _answers(self, questions: DataFrame, blocks: int, shards: int) -> DataFrame:
        counts = F.array(*(f"{name}_{cell}" for name, cell in MEASURES)).alias("counts")
        top_tier = self.counts.rows.select(F.lit(ORDER).alias("tier"), "ngram", counts)
        min_order = F.map_from_arrays(F.lit(list(TIERS)), F.lit(list(TIERS.values())))[
            F.col("tier")
        ]
        context = _last_bytes(F.shiftright("ngram", 8), min_order - 1)

        def get_replica_id(block: Column) -> Column:
            return F.when(
                F.col("tier") < ORDER, F.floor(block / BLOCKS_PER_COPY)
            ).otherwise(0)

        sharded_counts = top_tier.unionByName(self.continuations.rows).select(
            F.col("tier").cast("bigint").alias("tier"),
            _shard(context, shards).alias("shard"),
            F.explode(F.sequence(F.lit(0), get_replica_id(F.lit(blocks - 1)))).alias(
                "copy"
            ),
            "ngram",
            "counts",
        )
        requests = questions.withColumn("copy", get_replica_id(F.col("block")))
        totals = [self.counts.metrics[f"total_{cell}"] for cell in range(CELLS)]
        resolve = partial(
            _resolve_lookup_requests, totals=np.reshape(totals, (FOLDS, 2))
        )
        output_schema = f"{ADDRESS}, steps array<double>"
        return apply_to_pairs(
            requests, sharded_counts, ["tier", "shard", "copy"], resolve, output_schema
        )
