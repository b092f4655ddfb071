"""Detection and merging of duplicate letters across archives.

A group is the set of cleaned edge rows with the same date type, date, sender and recipient. Row
pairs are never enumerated: each group is aggregated to per-layer counts, which are then multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letterweave.conventions import DEFAULT_CONVENTIONS, LIST_SEPARATOR, Conventions
from letterweave.functions.dates import DAY, YEAR, year_span
from letterweave.functions.values import (
    count_distinct_elements,
    count_unordered_pairs,
    record,
    split_list,
    total,
)
from letterweave.operators.layers import LAYER, explode_layer_pairs
from letterweave.operators.network import has_both_endpoints
from letterweave.operators.shuffles import aggregate_by_keys, lookup
from letterweave.sources.scratch import materialize, materialize_with_stats

GROUP = ("date", "source", "target")
CANDIDATE_DETAIL_FIELDS = ("evt", "sending_place", "target_place")
COMPARED_FIELDS = ("sending_place", "target_place", "language")


def _pluralize(name: str) -> str:
    return name if name.endswith("s") else f"{name}s"


def _prefilter_candidates(
    edges: DataFrame, layer: str, within_layer: bool = False
) -> DataFrame:
    """Keep rows whose group spans multiple layers, or has multiple rows if ``within_layer`` is set.

    Duplicates are rare, so this prefilter groups by a hash of the key only. Hash collisions can only
    add false positives, and callers regroup the result by the exact key.
    """
    hashed = materialize(edges.withColumn("_group", F.xxhash64(*GROUP)))
    spans_layers = (F.min(layer) != F.max(layer)) | F.count(layer).between(
        1, F.count("*") - 1
    )
    is_candidate = F.count("*") > 1 if within_layer else spans_layers
    groups = (
        hashed.groupBy("_group").agg(is_candidate.alias("several")).filter("several")
    )
    return lookup(hashed, groups, ["_group"], "semi").drop("_group")


def duplicate_candidates(
    edges: DataFrame,
    date_type: str = DAY,
    compare: Sequence[str] = (),
    within_layer: bool = False,
    layer: str = LAYER,
    aggregates: Sequence[Column | str] = (),
) -> DataFrame:
    """Return groups of one date type with multiple layers, or multiple rows if ``within_layer`` is set.

    The layer column and each ``compare`` column are collected into arrays with pluralized names and
    one element per row, all in the same order. Only candidate rows are collected, and identical rows
    are shuffled as a single row with a count. ``aggregates`` are additional named aggregations over
    each group's rows, given as Columns or SQL expressions.
    """
    dated_edges = edges.filter(F.col("date_type") == date_type)
    columns = [*GROUP, layer, *compare]
    candidates = _prefilter_candidates(
        dated_edges if aggregates else dated_edges.select(*columns), layer, within_layer
    )
    variant_counts = candidates.groupBy(*columns).count()
    members = F.sort_array(F.collect_list(F.struct(layer, *compare, "count"))).alias(
        "members"
    )

    def expand_member_values(name: str) -> Column:
        repeated = F.transform(
            "members", lambda m: F.array_repeat(m[name], m["count"].cast("int"))
        )
        return F.flatten(repeated).alias(_pluralize(name))

    groups = aggregate_by_keys(
        variant_counts, GROUP, F.sum("count").alias("n_rows"), members
    ).select(
        *GROUP,
        "n_rows",
        count_distinct_elements(F.col("members")[layer]).alias(f"num_{layer}"),
        *map(expand_member_values, (layer, *compare)),
    )
    groups = groups.filter(F.col("n_rows" if within_layer else f"num_{layer}") > 1)
    if not aggregates:
        return groups
    agg_exprs = (F.expr(agg) if isinstance(agg, str) else agg for agg in aggregates)
    return lookup(groups, candidates.groupBy(*GROUP).agg(*agg_exprs), GROUP)


def _count_candidates_by_layer(
    edges: DataFrame, date_types: Sequence[str], layer: str, within_layer: bool = False
) -> DataFrame:
    """Return each candidate group's ``date_type`` and ``layers``, a sorted array of struct<layer, n>."""
    dated_edges = edges.filter(F.col("date_type").isin(*date_types)).select(
        "date_type", *GROUP, F.col(layer).alias("layer")
    )
    counts = (
        _prefilter_candidates(dated_edges, "layer", within_layer)
        .groupBy(*dated_edges.columns)
        .agg(F.count("*").alias("n"))
    )
    layers = F.sort_array(F.collect_list(F.struct("layer", "n"))).alias("layers")
    return (
        aggregate_by_keys(counts, ["date_type", *GROUP], layers)
        .filter(F.array_size("layers") >= (1 if within_layer else 2))
        .select("date_type", "layers")
    )


def duplicate_source_pairs(
    edges: DataFrame,
    date_types: Sequence[str] = (DAY, YEAR),
    within_layer: bool = False,
    layer: str = LAYER,
) -> DataFrame:
    """Count row pairs within candidate groups per layer pair, with a total per date type."""
    groups = _count_candidates_by_layer(edges, date_types, layer, within_layer)
    is_same_layer = F.col("a.layer") == F.col("b.layer")
    pair_count = F.when(is_same_layer, count_unordered_pairs(F.col("a.n"))).otherwise(
        F.col("a.n") * F.col("b.n")
    )
    return (
        explode_layer_pairs(groups, "layers", with_itself=True)
        .groupBy(
            "date_type",
            F.col("a.layer").alias("layer_a"),
            F.col("b.layer").alias("layer_b"),
        )
        .agg(F.sum(pair_count).alias("pairs"))
        .filter(F.col("pairs") > 0)
        .withColumn("total", F.sum("pairs").over(Window.partitionBy("date_type")))
    )


def duplicate_pair_total(
    edges: DataFrame, date_types: Sequence[str] = (DAY, YEAR), layer: str = LAYER
) -> DataFrame:
    """Count the groups that span multiple layers and the row pairs within them, per date type."""
    group_size = F.aggregate(
        "layers.n", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return (
        _count_candidates_by_layer(edges, date_types, layer)
        .withColumn("n", group_size)
        .groupBy("date_type")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum(count_unordered_pairs(F.col("n"))).alias("total"),
        )
    )


def duplicate_field_agreement(
    edges: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Count same-day matches with equal, different or missing values, per layer pair and field.

    Only rows with both endpoints can match. Per-layer row counts are computed both for the whole
    group and for each value. Multiplying the per-value counts gives the number of equal matches.
    """
    dated_edges = edges.filter(has_both_endpoints() & (F.col("date_type") == DAY))
    counts = (
        _prefilter_candidates(dated_edges.select(*GROUP, LAYER, *fields), LAYER)
        .unpivot([*GROUP, LAYER], list(fields), "field", "value")
        .withColumn("scope", F.explode(F.array_distinct(F.array(F.lit(None), "value"))))
        .groupBy(*GROUP, "field", "scope", LAYER)
        .agg(
            F.count("value").alias("present"),
            F.count_if(F.isnull("value")).alias("missing"),
        )
    )
    layers = F.sort_array(F.collect_list(F.struct(LAYER, "present", "missing"))).alias(
        "layers"
    )
    grouped_counts = aggregate_by_keys(counts, [*GROUP, "field", "scope"], layers)

    def count_matches(status_a: str, status_b: str, per_value: bool = False) -> Column:
        in_scope = F.col("scope").isNotNull() == per_value
        return total(F.when(in_scope, F.col("a")[status_a] * F.col("b")[status_b]))

    equal_count = count_matches("present", "present", per_value=True)
    return (
        explode_layer_pairs(grouped_counts, "layers")
        .groupBy(
            F.col("a")[LAYER].alias("layer_a"),
            F.col("b")[LAYER].alias("layer_b"),
            "field",
        )
        .agg(
            equal_count.alias("n_equal"),
            (count_matches("present", "present") - equal_count).alias("n_different"),
            count_matches("present", "missing").alias("only_a"),
            count_matches("missing", "present").alias("only_b"),
            count_matches("missing", "missing").alias("neither"),
        )
    )


def _group_duplicate_letters(edges: DataFrame, member: Column) -> DataFrame:
    """Return the date type, date, endpoints and distinct ``members`` of each merged letter.

    Most rows have no duplicate, so rows with a unique key hash bypass the aggregation.
    """
    key_columns = ["date_type", *GROUP]
    is_matchable = F.col("date_type").eqNullSafe(DAY) & has_both_endpoints()
    hashed = materialize(
        edges.withColumn(
            "_key", F.xxhash64(F.when(~is_matchable, F.col("evt")), *GROUP)
        )
    )
    duplicate_keys = materialize_with_stats(
        hashed.groupBy("_key").count().filter(F.col("count") > 1).select("_key")
    )
    unique_rows, candidates = (
        hashed.join(duplicate_keys, "_key", how) for how in ("anti", "semi")
    )

    spans_layers = (F.min(LAYER) != F.max(LAYER)).alias("shared")
    cross_layer_groups = aggregate_by_keys(
        candidates.filter(is_matchable), key_columns, spans_layers
    ).filter("shared")
    unmatched_letter_id = F.when(F.col("shared").isNull(), F.col("evt"))
    keyed = lookup(candidates, cross_layer_groups, key_columns, "left").withColumn(
        "own", unmatched_letter_id
    )
    merged = aggregate_by_keys(
        keyed, ["own", *key_columns], F.collect_set(member).alias("members")
    )
    return merged.drop("own").union(unique_rows.select(*key_columns, F.array(member)))


def merge_duplicate_letters(
    edges: DataFrame,
    fields: Sequence[str] = COMPARED_FIELDS,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Deduplicate letters across archives into a single catalogue.

    Same-day groups with both endpoints are merged if they span multiple layers. All other rows are
    merged only with rows that have the same letter ID. The list values of ``fields`` are unioned.
    """
    sentinels = conventions.sentinels
    missing_values = [
        "",
        *sorted({sentinels[name] for name in fields if name in sentinels}),
    ]

    def merge_field_values(name: str) -> Column:
        elements = split_list(F.array_join(F.col("members")[name], LIST_SEPARATOR))
        return F.sort_array(F.array_except(elements, F.lit(missing_values))).alias(
            _pluralize(name)
        )

    rows = edges.select("date_type", *GROUP, "evt", LAYER, *fields)
    return _group_duplicate_letters(rows, F.struct("evt", LAYER, *fields)).select(
        F.array_min("members.evt").alias("evt"),
        "date_type",
        *GROUP,
        *(
            F.sort_array(F.array_distinct(f"members.{c}")).alias(f"{c}s")
            for c in ("evt", LAYER)
        ),
        *map(merge_field_values, fields),
    )


def mixed_precision_duplicates(edges: DataFrame) -> DataFrame:
    """For letters dated by year or range, count other layers' day-precision rows within that span.

    To avoid a range join, this computes a cumulative count of day-precision rows by year for each
    sender-recipient pair and takes the difference between the span's bounds. The window input has
    one row per layer and year or distinct span, regardless of how many letters the pair has.
    """
    first_year, last_year = year_span(F.col("date_type"), F.col("date"))
    span_keys = (LAYER, "source", "target", "first_year", "last_year")
    span_counts = materialize(
        edges.filter(has_both_endpoints())
        .withColumns({"first_year": first_year, "last_year": last_year})
        .filter(F.col("first_year") <= F.col("last_year"))
        .groupBy(
            F.when(F.col("date_type") != DAY, F.col("evt")).alias("evt"), *span_keys
        )
        .count()
    )
    imprecise_letters = span_counts.filter(F.col("evt").isNotNull()).drop("count")
    day_precision_counts = span_counts.filter(F.col("evt").isNull()).withColumn(
        "year", F.col("first_year")
    )
    bounds = F.array(
        record(year=F.col("first_year") - 1, sign=F.lit(-1)),
        record(year="last_year", sign=F.lit(1)),
    )
    boundary_rows = (
        imprecise_letters.select(*span_keys).distinct().select("*", F.inline(bounds))
    )

    def cumulative_count(*keys: str) -> Column:
        return F.sum(F.coalesce("count", F.lit(0))).over(
            Window.partitionBy(*keys).orderBy("year")
        )

    candidates = (
        boundary_rows.unionByName(day_precision_counts, allowMissingColumns=True)
        .withColumn("anywhere", cumulative_count("source", "target"))
        .withColumn(
            "elsewhere", F.col("anywhere") - cumulative_count("source", "target", LAYER)
        )
        .groupBy(*span_keys)
        .agg(F.sum(F.col("sign") * F.col("elsewhere")).alias("candidates"))
        .filter(F.col("candidates") > 0)
    )
    return lookup(imprecise_letters, candidates, span_keys)
