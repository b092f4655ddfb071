"""Impute a letter's language from its correspondents, fonds, archive and place of sending.

Each context of a letter votes for its most frequent language, in proportion to that language's
share. Each context type is weighted by the pairwise agreement rate of letters within its contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.conventions import SENTINELS
from letterweave.functions.values import record, split_list, zero_if_null
from letterweave.learning.contexts import (
    CONTEXTS,
    aggregate_by_letter,
    build_memberships,
)
from letterweave.operators.shuffles import salted_lookup
from letterweave.sources.scratch import ScratchDir


def _agreement_counts(n_letters: Column, matching_pairs: Column) -> Column:
    """Return a context's comparable letters (``compared``) and expected agreements (``agree``)."""
    return record(
        compared=zero_if_null(F.when(n_letters > 1, n_letters)),
        agree=zero_if_null(F.when(n_letters > 1, matching_pairs / (n_letters - 1))),
    )


def _leave_one_out_votes(memberships: DataFrame) -> DataFrame:
    """Compute each context's leave-one-out vote for a letter of each ``known`` language.

    Returns the top ``language``, its ``share``, and the context's agreement counts including
    (``with_own``) and excluding (``without_own``) the held-out letter. ``stake`` discounts small
    contexts: it is 0.5 when only one other letter has a known language.
    """
    by_context = Window.partitionBy("context", "key")
    rank_window = by_context.orderBy(F.desc("entry"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_held_out = F.col("known").isNotNull().cast("double")
    n = F.col("entry.n")
    top, runner_up = (F.nth_value("entry", rank).over(full_window) for rank in (1, 2))
    adjusted_top = F.greatest(top.withField("n", top["n"] - 1), runner_up)
    vote = F.when(F.col("known") == top["language"], adjusted_top).otherwise(top)
    n_letters = F.sum(n).over(full_window)
    matching_pairs = F.sum(n * (n - 1)).over(full_window)
    n_others = n_letters - n_held_out
    counts = memberships.groupBy("context", "key", "known").count()
    return counts.withColumn(
        "entry", record(n=F.col("count") * n_held_out, language="known")
    ).select(
        *counts.columns,
        F.when(n_others > 0, vote["language"]).alias("language"),
        (vote["n"] / (n_others + 1)).alias("share"),
        (n_others / (n_others + 1)).alias("stake"),
        _agreement_counts(n_letters, matching_pairs).alias("with_own"),
        _agreement_counts(n_others, matching_pairs - 2 * (n - 1) * n_held_out).alias(
            "without_own"
        ),
        (F.row_number().over(rank_window) == 1).alias("is_leader"),
    )


def _weight_votes(
    letter_votes: DataFrame, context_votes: DataFrame, n_votes: int
) -> DataFrame:
    """Return mean share and stake per letter, context type and language, weighted by type."""

    def own_contribution(metric: str) -> Column:
        return F.col("with_own")[metric] - F.col("without_own")[metric]

    metrics = ("compared", "agree")
    type_totals = context_votes.filter("is_leader").groupBy("context")
    type_totals = type_totals.agg(
        *(F.sum(F.col("with_own")[name]).alias(name) for name in metrics)
    )
    keys = ["known", "context", "language"]
    own_cols = (own_contribution(name).alias(f"own_{name}") for name in metrics)
    votes = letter_votes.select(
        "evt", "is_joint", *keys, "share", "stake", *own_cols, F.lit(1).alias("keys")
    )
    vote_totals = aggregate_by_letter(votes, keys, F.sum, n_votes)
    type_window = Window.partitionBy("evt", "context")
    compared, agree = (
        F.col(name) - F.sum(f"own_{name}").over(type_window) for name in metrics
    )
    # Contexts overlap, so square the odds to keep many weak signals from outweighing a strong one.
    weight = ((agree + 1) / (compared - agree + 1)) ** 2 / F.sum("keys").over(
        type_window
    )
    weighted_cols = {"share": weight * F.col("share"), "stake": weight * F.col("stake")}
    return vote_totals.join(F.broadcast(type_totals), "context").withColumns(
        weighted_cols
    )


def impute_letter_language(
    edges: DataFrame, sentinel: str = SENTINELS["language"]
) -> DataFrame:
    """Return each letter's known language, if unique, and a prediction with its vote share."""
    scratch = ScratchDir(edges.sparkSession, "languages")
    languages = F.array_remove(F.array_remove(split_list("language"), ""), sentinel)
    exploded = edges.withColumn("language", F.explode_outer(languages))
    memberships = build_memberships(exploded, F.col("language"), CONTEXTS, scratch)
    votes = scratch.save(_leave_one_out_votes(memberships.rows))
    keys = ["context", "key", "known"]
    letter_votes = salted_lookup(
        memberships.rows, votes, keys, "count", spread=["evt"], merge=True
    )
    best = F.max(F.struct(F.round("share", 9).alias("share"), "language"))
    return scratch.finish(
        _weight_votes(letter_votes, votes.rows, memberships.count)
        .groupBy("evt", "known", "language")
        .agg(F.sum("share").alias("share"), F.sum("stake").alias("stake"))
        .groupBy("evt", F.col("known").alias("known_language"))
        .agg(
            best["language"].alias("predicted_language"),
            F.try_divide(F.max("share"), F.sum("stake")).alias("confidence"),
        )
    )
