"""Resolve proxies (archive-specific actor records) to canonical actors.

Match keys avoid pairwise comparison of proxies. Each key is a name variant, optionally combined
with one fact about the proxy. Linked proxies that share a key vote for their actors, and the
existing links are also used to estimate the reliability of each key type. Both steps are
leave-one-out: a proxy's own link is excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave import vocabulary as v
from letterweave.functions import names
from letterweave.functions.terms import leading_year
from letterweave.functions.values import record, zero_if_null
from letterweave.operators.shuffles import lookup, skew_join
from letterweave.operators.triples import Attribute, attribute_values, statements
from letterweave.sources.scratch import ScratchDir

MIN_CONFIDENCE = 0.3
BIOGRAPHICAL_ATTRIBUTES = (
    Attribute(v.BIRTH, v.SPAN_BEGIN),
    Attribute(v.DEATH, v.SPAN_END),
    Attribute(v.BORN_IN),
    Attribute(v.DIED_AT),
)
# With one vote held out, a key's top two actors are always among its original top three.
TOP_CANDIDATES = 3
CORRESPONDENT = "correspondent"
FUZZY_MATCH = "one letter apart"
# Existing links say little about fuzzy matches, as most votes under a fuzzy key are exact matches.
FUZZY_MATCH_WEIGHT = 0.7


def _extract_proxies(graph: DataFrame) -> DataFrame:
    """Return every ``proxy``, with its ``known_person`` if it is linked to exactly one actor."""
    is_link = F.col("p") == v.PROXY_FOR
    return (
        graph.filter(F.col("p").isin(v.PROXY_FOR, v.AUTHOR, v.RECIPIENT))
        .select(
            F.when(is_link, F.col("s")).otherwise(F.col("o")).alias("proxy"),
            F.when(is_link, F.col("o")).alias("person"),
        )
        .distinct()
        .groupBy("proxy")
        .agg(F.when(F.count("person") == 1, F.min("person")).alias("known_person"))
    )


def _extract_name_variants(graph: DataFrame, proxies: DataFrame) -> DataFrame:
    """Return the full form, short form and spelling keys of each proxy's names."""
    words = F.col("words")
    return (
        statements(graph, v.LABEL, "proxy", "label")
        .select(
            "proxy",
            F.explode(F.array(names.tokenize_name(F.col("label")))).alias("words"),
        )
        .distinct()
        .filter(F.array_size(words) > 0)
        .join(proxies, "proxy")
        .select(
            "proxy",
            "known_person",
            names.full_name(words).alias("full"),
            names.short_name(words).alias("short"),
            names.is_abbreviated(words).alias("abbreviated"),
            names.spelling_keys(words).alias("spellings"),
        )
    )


def _extract_facts(graph: DataFrame, name_variants: DataFrame) -> DataFrame:
    """Return disambiguating ``(proxy, fact, value)`` rows, plus one for name-only matching."""
    is_year = F.col("p").isin(v.BIRTH, v.DEATH)
    biographical_facts = attribute_values(graph, graph, BIOGRAPHICAL_ATTRIBUTES).select(
        "s", "p", F.when(is_year, leading_year(F.col("o"))).otherwise(F.col("o"))
    )
    authors = statements(graph, v.AUTHOR, "evt", "a").distinct()
    author_recipient_pairs = skew_join(
        authors, statements(graph, v.RECIPIENT, "evt", "b"), ["evt"]
    )
    correspondents = (
        author_recipient_pairs.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("self", "proxy")
        )
        .distinct()
        .join(name_variants, "proxy")
        .select("self", F.lit(CORRESPONDENT), F.coalesce("short", "full"))
    )
    name_only = name_variants.select(
        "proxy", F.lit("alone").alias("fact"), F.lit("").alias("value")
    )
    return name_only.union(biographical_facts).union(correspondents).dropna().distinct()


def _build_match_keys(graph: DataFrame, name_variants: DataFrame) -> DataFrame:
    """Build each proxy's match keys with its ``vote``; ``asks`` flags keys used for lookup.

    Full names match if they are equal or differ by one character. Initials match only when at least
    one name is abbreviated. A proxy gets one vote per key, even if several of its names produce it.
    """
    is_short = F.col("abbreviated")
    always = F.lit(True)
    forms = F.array(
        record(form=F.lit("full name"), name="full", votes=~is_short, asks=~is_short),
        record(form=F.lit("from initial"), name="short", votes=always, asks=is_short),
        record(form=F.lit("to initial"), name="short", votes=is_short, asks=~is_short),
    )
    fuzzy_forms = F.transform(
        "spellings",
        lambda key: record(
            form=F.lit(FUZZY_MATCH), name=key, votes=~is_short, asks=~is_short
        ),
    )
    # A proxy can have very many correspondents, so skip their fuzzy keys to limit fan-out.
    forms = F.when(F.col("fact") == CORRESPONDENT, forms).otherwise(
        F.concat(forms, fuzzy_forms)
    )
    return (
        name_variants.join(_extract_facts(graph, name_variants), "proxy")
        .select("*", F.inline(forms))
        .filter(F.col("name").isNotNull() & (F.col("votes") | F.col("asks")))
        .select(
            F.xxhash64("form", "fact", "name", "value").alias("key"),
            F.concat_ws(", ", "form", "fact").alias("kind"),
            "proxy",
            F.when(F.col("votes"), F.col("known_person")).alias("vote"),
            "asks",
        )
        .groupBy("key", "kind", "proxy")
        .agg(F.max("vote").alias("vote"), F.bool_or("asks").alias("asks"))
    )


def _tally_votes(match_keys: DataFrame) -> DataFrame:
    """Count ``votes`` and distinct ``actors`` per key, with the top candidates as ``leaders``."""
    counts = (
        match_keys.filter(F.col("vote").isNotNull())
        .groupBy("key", "kind", "vote")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("count"), "vote")
    )
    top_candidates = (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= TOP_CANDIDATES)
        .groupBy("key")
        .agg(F.collect_list(F.struct("count", "vote")).alias("leaders"))
    )
    totals = counts.groupBy("key", "kind").agg(
        F.sum("count").alias("votes"), F.count("*").alias("actors")
    )
    return totals.join(top_candidates, "key")


def _score_candidates(match_keys: DataFrame, vote_totals: DataFrame) -> DataFrame:
    """Compute the match ``strength`` per proxy, key type and candidate ``person``.

    Each key scores its top candidate by the vote margin over the runner-up. A key type's
    reliability is the fraction of its votes, excluding the first per key, that repeat an earlier
    vote.
    """
    vote_counts = (
        match_keys.filter(F.col("vote").isNotNull()).groupBy("key", "vote").count()
    )
    queries = match_keys.filter("asks").join(vote_totals, ["key", "kind"])
    joined = lookup(queries, vote_counts, ["key", "vote"], "left")

    def exclude_own_vote(candidate: Column) -> Column:
        own_vote = candidate["vote"].eqNullSafe(F.col("vote")).cast("int")
        return record(count=candidate["count"] - own_vote, person=candidate["vote"])

    has_vote = F.col("vote").isNotNull()
    top, runner_up = (F.get("standing", index) for index in (0, 1))
    vote_margin = top["count"] - zero_if_null(runner_up["count"])
    margins = (
        joined.withColumn(
            "standing",
            F.sort_array(F.transform("leaders", exclude_own_vote), asc=False),
        )
        .groupBy(
            "proxy", "kind", F.when(vote_margin > 0, top["person"]).alias("person")
        )
        .agg(
            F.max(
                F.try_divide(vote_margin, F.col("votes") - has_vote.cast("int"))
            ).alias("margin"),
            F.count_if(F.col("count") > 1).alias("own_repeats"),
            F.count_if(has_vote & (F.col("votes") > 1)).alias("own_later"),
        )
    )
    type_totals = vote_totals.groupBy("kind").agg(
        F.sum(F.col("votes") - F.col("actors")).alias("repeats"),
        F.sum(F.col("votes") - 1).alias("later"),
    )
    repeat_votes, later_votes = (
        F.col(name) - F.sum(f"own_{name}").over(Window.partitionBy("proxy", "kind"))
        for name in ("repeats", "later")
    )
    weight = F.when(
        F.col("kind").startswith(FUZZY_MATCH), FUZZY_MATCH_WEIGHT
    ).otherwise(1.0)
    # Safe to broadcast: one key type per name form and fact, regardless of graph size.
    return (
        margins.join(F.broadcast(type_totals), "kind")
        .repartition("proxy")
        .withColumn(
            "strength",
            weight * F.col("margin") * (repeat_votes + 1) / (later_votes + 2),
        )
        .filter(F.col("person").isNotNull())
    )


def match_actor_proxies(
    graph: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each proxy's known actor and its best match, unless tied or below the threshold."""
    scratch = ScratchDir(graph.sparkSession, "proxies")
    proxies = scratch.save(_extract_proxies(graph)).rows
    name_variants = scratch.save(_extract_name_variants(graph, proxies)).rows
    match_keys = scratch.save(_build_match_keys(graph, name_variants)).rows
    vote_totals = scratch.save(_tally_votes(match_keys)).rows

    proxy_window = Window.partitionBy("proxy")
    max_rank = F.count("*").over(proxy_window.orderBy(F.desc("support")))
    matches = (
        _score_candidates(match_keys, vote_totals)
        .groupBy("proxy", F.col("person").alias("predicted_person"))
        .agg(
            F.round(F.sum("strength"), 9).alias("support"),
            F.max("strength").alias("strongest"),
        )
        .withColumn(
            "share", F.try_divide("support", F.sum("support").over(proxy_window))
        )
        .withColumn("confidence", F.col("strongest") * F.col("share"))
        .withColumn("leads", max_rank == 1)
        .filter(F.col("leads") & (F.col("confidence") >= min_confidence))
    )
    predictions = matches.select("proxy", "predicted_person", "confidence")
    return scratch.finish(proxies.join(predictions, "proxy", "left"))
