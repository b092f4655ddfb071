"""Sample sources to target mixture weights using hash thresholds, without sorting documents.

For a source upsampled 2.4 times, every document is emitted twice, plus a third time if its hash is
below a threshold. The threshold is found from a histogram of sizes over hash buckets; only the
bucket that exhausts the budget is refined. Hashes depend only on the id and the seed, so sampling
is deterministic and a larger budget selects a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.llm.text import word_count
from letterweave.operators.ranking import number_rows
from letterweave.operators.shuffles import lookup, salted_lookup
from letterweave.sources.scratch import ScratchDir

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. ``weights`` has ``source`` and ``weight`` columns.

    The total budget is ``share`` times the corpus size and is allocated by weight, with each source
    capped at ``max_repeats`` times its own size. ``size`` is an expression such as a token count;
    it defaults to the word count of ``text``.
    """

    weights: DataFrame
    size: Column | None = None
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"


def cycled_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in name order, nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    index = ((F.col("position") - 1) % len(pattern)).cast("int")
    weight = F.get(F.lit([float(value) for value in pattern]), index)
    return number_rows(sources, F.asc_nulls_last("source")).select(
        "source", weight.alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Allocate the budget by weight, redistributing the excess from capped sources."""
    limit = F.col("source_size") * max_repeats
    allocation, n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > limit
        count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if count <= n_capped or not uncapped_weight:
            return F.least(allocation, limit.cast("double"))
        allocation = F.col("weight") * float(budget - capped_size) / uncapped_weight
        n_capped = count


def _find_hash_thresholds(
    sizes: DataFrame, budgets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Find each source's hash threshold so the total size below it is closest to its ``budget``.

    ``bucket`` is a hash prefix. Each pass subdivides the boundary bucket of each source until it
    contains a single distinct hash.
    """
    boundaries = scratch.save(budgets.withColumn("bucket", F.lit(0).cast("bigint")))
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    for shift in range(HASH_BITS, 0, -BUCKET_BITS):
        bucketed = sizes.withColumn("bucket", F.shiftright("hash", shift))
        matched = salted_lookup(
            bucketed, boundaries, ["source", "bucket"], "rows", spread=["hash"]
        )
        sub_bucket = F.shiftright("hash", shift - BUCKET_BITS).alias("bucket")
        histogram = matched.groupBy("source", "budget", sub_bucket).agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        remaining = histogram.withColumn(
            "budget", F.col("budget") - running_total + F.col("size")
        )
        boundaries = scratch.save(
            remaining.filter(
                F.col("budget").between(1, F.col("size"))
            ).withColumnRenamed("size", "held"),
            unresolved=F.count_if(F.col("lowest") < F.col("highest")),
        )
        if not boundaries.metrics["unresolved"]:
            break
    include_last = (2 * F.col("budget") >= F.col("held")).cast("bigint")
    return boundaries.rows.select(
        "source", (F.col("lowest") + include_last).alias("threshold")
    )


def _build_mix_plan(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each input row as the struct ``row``, along with its sampling plan columns."""
    scratch = ScratchDir(docs.sparkSession, "mixing")
    size = F.greatest(
        (word_count("text") if mix.size is None else mix.size).cast("long"), F.lit(0)
    )
    id_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(mix.seed), mix.id_column), 64 - HASH_BITS
    )
    rows = docs.select(F.struct("*"), mix.source_column, size, id_hash)
    rows = rows.toDF("row", "source", "size", "hash")
    sizes = scratch.save(rows.drop("row"), total=F.sum("size"))

    totals = sizes.rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weights = mix.weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = lookup(totals, weights, ["source"], "left")
    sources = scratch.save(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    ).rows
    target = _allocate_budget(
        sources, mix.share * (sizes.metrics["total"] or 0), mix.max_repeats
    )
    target_size = F.round(target).cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    passes = F.call_function("div", target_size, source_size)
    budget = target_size % source_size
    sources = sources.withColumns(
        {"target": target, "passes": passes, "budget": budget}
    )

    budgets = sources.filter(F.col("budget") > 0).select("source", "budget", "rows")
    thresholds = _find_hash_thresholds(sizes.rows, budgets, scratch)
    plan = scratch.save(lookup(sources, thresholds, ["source"], "left"))
    scratch.keep_only(plan)
    extra_copy = F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    planned = salted_lookup(rows, plan, ["source"], "rows", spread=["hash"])
    return planned.withColumn("copies", F.col("passes") + extra_copy)


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    The sampled size of each source is within half a document of its target.

    A null source is its own group; sources without a positive weight get no copies. A null size
    counts as 0. Rows with duplicate ids, including null, all count and are sampled together.
    Existing columns are preserved unless an added column has the same name. Empty input returns
    no rows.
    """
    row = F.col("row")
    for name in ("size", "source_size", "target", "copies"):
        row = row.withField(name, F.col(name))
    return _build_mix_plan(docs, mix).select(row.alias("row")).select("row.*")


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged ``copies`` times (see ``plan_mix``)."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _build_mix_plan(docs, mix).select("row", repeats).select("row.*")
