"""Contexts that group related letters for prediction, such as letters with the same sender.

A model aggregates known values per context and then subtracts each letter's own contribution.
Every prediction is therefore leave-one-out, and predictions for letters with known values can be
used to measure the model's accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.functions.values import record
from letterweave.operators.layers import LAYER
from letterweave.operators.shuffles import aggregate_by_keys, lookup, task_count
from letterweave.sources.scratch import Saved, ScratchDir

# Grouping columns for each context.
CONTEXTS = {
    "pair": ("source", "target"),
    "sender": ("source",),
    "recipient": ("target",),
    "fonds": (LAYER, "fonds"),
    "archive": (LAYER,),
    "place": ("sending_place",),
    "all": (),
}


def context_key(*columns: str) -> Column:
    """Return a hash of the columns, or null if any of them is null."""
    key = F.xxhash64(F.lit(0), *columns)
    for name in columns:
        key = F.when(F.col(name).isNotNull(), key)
    return key


def _unanimous_value(name: str) -> Column:
    return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)


def build_memberships(
    edges: DataFrame,
    known_value: Column,
    contexts: Collection[str],
    scratch: ScratchDir,
) -> Saved:
    """Build distinct (evt, context, key) rows, with ``known`` set if the letter's rows agree on it.

    A letter whose rows have different keys, such as one with several senders or recipients, is
    flagged ``is_joint`` and belongs to the contexts of all its rows.
    """

    def explode_contexts(df: DataFrame, is_joint: bool) -> DataFrame:
        structs = (
            record(context=F.lit(c), key=F.col("keys")[i])
            for i, c in enumerate(contexts)
        )
        exploded = df.select("evt", "known", F.inline(F.array(*structs))).dropna(
            subset="key"
        )
        return exploded.withColumn("is_joint", F.lit(is_joint))

    keys = F.array(*(context_key(*CONTEXTS[name]) for name in contexts))
    keyed = edges.select("evt", known_value.alias("known"), keys.alias("keys"))
    letters = scratch.save(
        aggregate_by_keys(
            keyed, ["evt"], _unanimous_value("known"), _unanimous_value("keys")
        )
    )
    non_joint = explode_contexts(letters.rows.dropna(subset="keys"), False)
    # Force a sort-merge join: both sides scale with the number of letters, even if Spark estimates
    # from the compressed file size that one is small enough to broadcast.
    joint_letters = letters.rows.filter(F.isnull("keys")).drop("keys").hint("merge")
    joint = explode_contexts(
        lookup(keyed.drop("known"), joint_letters, ["evt"]), True
    ).distinct()
    memberships = scratch.save(non_joint.union(joint))
    scratch.discard(letters)
    return memberships


def aggregate_by_letter(
    memberships: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    n_rows: int,
) -> DataFrame:
    """Aggregate ``n_rows`` memberships to one row per letter and ``keys``, partitioned by letter.

    ``keys`` include the context, so only joint letters need ``agg_func``. They are aggregated
    before repartitioning because a circular letter can have any number of recipients.
    """
    value_cols = [
        name for name in memberships.columns if name not in ("evt", "is_joint", *keys)
    ]
    non_joint = memberships.filter(~F.col("is_joint")).select("evt", *keys, *value_cols)
    joint = (
        memberships.filter("is_joint")
        .groupBy("evt", *keys)
        .agg(*map(agg_func, value_cols))
    )
    return non_joint.union(joint).repartition(
        task_count(memberships.sparkSession, n_rows), "evt"
    )
