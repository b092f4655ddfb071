"""Estimate a letter's year from its correspondents' other letters and biographical dates.

Each predictor estimates the year as a baseline plus a context's mean offset. The mean and variance
of the offset are fitted on the context's dated letters, and the estimates are combined in a
precision-weighted average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY, year_span
from letterweave.functions.values import record, zero_if_null
from letterweave.learning.contexts import (
    aggregate_by_letter,
    context_key,
    build_memberships,
)
from letterweave.operators.shuffles import salted_lookup
from letterweave.sources.scratch import Saved, ScratchDir

# Birth and death years at or above this value are placeholders for "unknown" or "still alive".
PLACEHOLDER_YEAR = 3000
# Strength of the variance prior, as a pseudo-count of letters.
PRIOR_LETTERS = 3
# Prior standard deviation, in years, for each context type.
SPREADS = {"pair": 5, "sender": 12, "recipient": 15, "all": 30}
LIFE_SPREAD = 15
ROLES = ("sender", "recipient")


def _estimate_prime_years(nodes: DataFrame) -> DataFrame:
    """Estimate each actor's prime year: the floruit midpoint, falling back to about age 45."""
    active_years = F.regexp_extract_all("floruit", F.lit(r"\d{4}"), 0).cast(
        "array<int>"
    )
    birth, death = (
        F.when(F.col(name).between(1, PLACEHOLDER_YEAR - 1), F.col(name))
        for name in ("birthyear", "deathyear")
    )
    midpoint = (F.array_min(active_years) + F.array_max(active_years)) / 2
    prime_year = F.coalesce(midpoint, (birth + death) / 2 + 10, birth + 45, death - 25)
    actors = nodes.groupBy(context_key("person")).agg(F.avg(prime_year).cast("int"))
    return actors.toDF("key", "prime").dropna()


def _offset(baseline: Column) -> Column:
    return F.col("known").cast("double") - baseline


def _aggregate_offset_stats(baseline: Column) -> Column:
    """Aggregate the count (``dated``), sum (``offsets``) and sum of ``squares`` of the offsets."""
    offset = _offset(baseline)
    n_dated = F.count(offset).cast("double")
    return record(dated=n_dated, offsets=F.sum(offset), squares=F.sum(offset * offset))


def _weighted_year_estimate(
    stats: Column, baseline: Column, prior_std: Column
) -> dict[str, Column]:
    """Return a predictor's ``weight`` and its weighted leave-one-out estimate (``years``)."""
    held_out = zero_if_null(_offset(baseline))
    n = F.when(
        baseline.isNotNull(), stats["dated"] - F.col("known").isNotNull().cast("double")
    )
    mean = F.try_divide(stats["offsets"] - held_out, n)
    sum_sq = (
        stats["squares"]
        - held_out * held_out
        - n * mean * mean
        + PRIOR_LETTERS * prior_std * prior_std
    )
    # Predictors overlap, so square the precision to stop many weak ones outweighing a strong one.
    weight = F.pow(n * (n + (PRIOR_LETTERS - 1)) / ((n + 1) * sum_sq), 2)
    return {"years": weight * (baseline + mean), "weight": weight}


def _estimate_from_correspondents(
    memberships: Saved, prime_years: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each letter's summed correspondent estimates and the mean prime year per role."""
    context = F.col("context")
    correspondents = memberships.rows.filter(context != "all")
    stats = scratch.save(
        correspondents.groupBy("context", "key")
        .agg(
            F.count("*").alias("letters"),
            _aggregate_offset_stats(F.lit(0)).alias("sums"),
        )
        .join(prime_years.hint("merge"), "key", "left")
    )
    prior_std = F.coalesce(
        *(F.when(context == name, std) for name, std in SPREADS.items())
    )
    estimates = (
        salted_lookup(
            correspondents,
            stats,
            ["context", "key"],
            "letters",
            spread=["evt"],
            merge=True,
        )
        .withColumns(_weighted_year_estimate(F.col("sums"), F.lit(0), prior_std))
        # Retain letters that have no known correspondent.
        .unionByName(
            memberships.rows.filter(context == "all"), allowMissingColumns=True
        )
        .select("evt", "is_joint", "known", "context", "years", "weight", "prime")
    )
    # Average within each context type so that many recipients do not outweigh a single sender.
    type_means = aggregate_by_letter(
        estimates, ["known", "context"], F.avg, memberships.count
    )
    return type_means.groupBy("evt", "known").agg(
        *(F.sum(name).alias(name) for name in ("years", "weight")),
        *(
            F.max(F.when(context == role, F.col("prime"))).cast("int").alias(role)
            for role in ROLES
        ),
    )


def _add_global_estimates(letters: DataFrame) -> DataFrame:
    """Add the collection-wide estimate and a biographical estimate for each role.

    Biographical predictors use the role's mean prime year as their baseline. Each predictor has
    one set of statistics for the whole collection, inlined as literals to avoid a shuffle.
    """
    predictors = {"all": (F.lit(0), SPREADS["all"])}
    predictors |= {f"{role}_life": (F.col(role), LIFE_SPREAD) for role in ROLES}
    totals = letters.agg(
        *(_aggregate_offset_stats(baseline) for baseline, _ in predictors.values())
    ).first()
    for total, (baseline, prior_std) in zip(totals, predictors.values()):
        stats = record(
            **{name: F.lit(x).cast("double") for name, x in total.asDict().items()}
        )
        estimate = _weighted_year_estimate(stats, baseline, F.lit(prior_std))
        updates = {
            name: zero_if_null(name) + zero_if_null(estimate[name]) for name in estimate
        }
        letters = letters.withColumns(updates)
    return letters


def _clamp_to_other_years(year: Column, dated_letters: DataFrame) -> Column:
    """Clamp ``year`` to the range of ``known`` years, excluding the current letter."""
    # Safe to collect: four-digit years bound the size of the histogram.
    histogram = dated_letters.groupBy("known").count().collect()
    years = sorted(
        known_year for known_year, count in histogram for _ in range(min(count, 2))
    )
    if len(years) < 2:
        return F.lit(None)
    earliest = F.when(F.col("known") == years[0], years[1]).otherwise(years[0])
    latest = F.when(F.col("known") == years[-1], years[-2]).otherwise(years[-1])
    return F.least(F.greatest(year, earliest), latest)


def estimate_letter_year(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Predict each letter's year from cleaned edges, with its known year if exact dates agree."""
    year = F.when(
        F.col("date_type") == DAY, year_span(F.col("date_type"), F.col("date"))[0]
    )
    scratch = ScratchDir(edges.sparkSession, "years")
    memberships = build_memberships(edges, year, SPREADS, scratch)
    totals = scratch.save(
        _estimate_from_correspondents(
            memberships, _estimate_prime_years(nodes), scratch
        )
    )
    scratch.keep_only(totals)
    letters = _add_global_estimates(totals.rows)
    estimate = F.rint(F.try_divide("years", "weight"))
    predicted = _clamp_to_other_years(
        estimate, totals.rows.dropna(subset="known")
    ).cast("int")
    return scratch.finish(
        letters.select(
            "evt", F.col("known").alias("known_year"), predicted.alias("predicted_year")
        )
    )
