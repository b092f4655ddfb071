"""Record counts and metadata completeness metrics per archive.

Inputs must be cleaned tables, with missing values represented as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from letterweave.functions.dates import DAY, MISSING, year_span
from letterweave.functions.values import record, total, zero_if_null
from letterweave.operators.cleaning import add_short_labels
from letterweave.operators.layers import LAYER, SHORT_LABEL
from letterweave.operators.network import has_both_endpoints
from letterweave.operators.node_overlap import layer_sizes
from letterweave.operators.ranking import number_layers
from letterweave.operators.reshaping import roll_up

EDGE_FIELDS = ("date", "language", "sending_place", "target_place")
NODE_FIELDS = (
    "birthyear",
    "birthplace",
    "deathplace",
    "occupations",
    "gender",
    "links",
)
DEGREE_THRESHOLDS = (1, 5, 10, 50, 100, 250, 500, 1000)
PERSONS = {"type": "Person"}


def _count_present(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return F.count(F.when(~F.isnan(column), F.col(column)))
    return F.count(column)


def _add_actor_counts(
    layer_stats: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    actor_counts = layer_sizes(nodes).select(LAYER, "nodes")
    return (
        add_short_labels(layer_stats, labels)
        .join(actor_counts, LAYER, "left")
        .select(
            LAYER,
            SHORT_LABEL,
            *layer_stats.columns[1:],
            zero_if_null("nodes").alias("actors"),
        )
    )


def source_summary(edges: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Count distinct letters and node rows per archive, ranked by descending letter count."""
    letter_counts = edges.groupBy(LAYER).agg(F.count_distinct("evt").alias("letters"))
    return number_layers(
        _add_actor_counts(letter_counts, nodes, labels), F.desc("letters"), LAYER
    )


def snapshot_summary(
    edges: DataFrame, nodes: DataFrame, labels: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count edge rows, letters, day-precision rows and actors per archive, plus any ``extra_aggs``."""
    counts = edges.groupBy(LAYER).agg(
        F.count("*").alias("edge_rows"),
        F.count_distinct("evt").alias("letters"),
        F.count_if(F.col("date_type") == DAY).alias("day_dated_rows"),
        *extra_aggs,
    )
    return _add_actor_counts(counts, nodes, labels)


def field_completeness(
    edges: DataFrame, fields: Sequence[str], layer: str
) -> DataFrame:
    """Return each layer's row count and the share of rows in which each field is populated."""
    return edges.groupBy(layer).agg(
        F.count("*").alias("n_rows"),
        *(
            (_count_present(edges, name) / F.count("*")).alias(f"{name}_share")
            for name in fields
        ),
    )


def edge_completeness(
    edges: DataFrame, fields: Sequence[str] = EDGE_FIELDS, layer: str = LAYER
) -> DataFrame:
    """Return ``field_completeness`` with layers ranked by descending row count."""
    return number_layers(
        field_completeness(edges, fields, layer), F.desc("n_rows"), layer
    )


def completeness_by_fonds(
    edges: DataFrame, fields: Sequence[str] = EDGE_FIELDS
) -> DataFrame:
    """Count each field's populated rows per fonds, per archive and overall, marked by ``level``."""
    counts = {
        "with_endpoints": F.count_if(has_both_endpoints()),
        **{f"with_{name}": _count_present(edges, name) for name in fields},
    }
    totals = roll_up(
        edges,
        [LAYER, "fonds"],
        measures=[count.alias(name) for name, count in counts.items()],
        merged=[F.sum(name).alias(name) for name in counts],
    )
    level = F.get(F.lit(["all", "layer", "fonds"]), F.col("depth"))
    return totals.select(level.alias("level"), "*").drop("depth")


def date_precision_profile(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Count rows per layer and date type, with their share of the layer's dated and total rows."""
    counts = edges.groupBy(
        layer, F.coalesce("date_type", F.lit(MISSING)).alias("date_type")
    ).agg(F.count("*").alias("n_rows"))
    layer_window = Window.partitionBy(layer)
    dated_count = F.when(F.col("date_type") != MISSING, F.col("n_rows"))
    return counts.select(
        "*",
        (dated_count / F.sum(dated_count).over(layer_window)).alias("share"),
        (F.col("n_rows") / F.sum("n_rows").over(layer_window)).alias("share_of_all"),
    )


def temporal_coverage(edges: DataFrame, layer: str = LAYER) -> DataFrame:
    """Count the rows per layer that ``certainly`` and ``possibly`` fall in each year.

    ``expected`` distributes each range evenly over its years, so it sums to the number of rows with
    a year. Rows are aggregated by span before the spans are exploded. Reversed ranges are excluded.
    """
    first_year, last_year = year_span(F.col("date_type"), F.col("date"))
    span_counts = edges.groupBy(
        layer, first_year.alias("first"), last_year.alias("last")
    ).count()
    num_years = F.col("last") - F.col("first") + 1
    return (
        span_counts.filter(num_years > 0)
        .withColumn("year", F.explode(F.sequence("first", "last")))
        .groupBy(layer, "year")
        .agg(
            total(F.when(num_years == 1, F.col("count"))).alias("certainly"),
            F.sum("count").alias("possibly"),
            F.sum(F.col("count") / num_years).alias("expected"),
        )
    )


def node_completeness_by_degree(
    nodes: DataFrame,
    fields: Sequence[str] | None = None,
    thresholds: Sequence[int] = DEGREE_THRESHOLDS,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute the share of nodes with each field populated, per minimum-degree cohort.

    Cohort 0 contains all nodes. Each positive threshold defines a cohort of the nodes that have at
    least that degree and match ``filters``. Empty cohorts have size 0 and null shares. ``fields``
    defaults to all columns.
    """
    fields = list(fields or nodes.columns)
    cohorts = sorted({0, *thresholds})
    matches_filters = reduce(
        and_, (F.col(name) == v for name, v in (filters or {}).items()), F.lit(True)
    )
    cohort_cases = [
        F.when(matches_filters & (F.col("degree") >= t), t) for t in reversed(cohorts)
    ]
    # Count each node once, in its highest cohort, then add this small aggregate to lower cohorts.
    band_counts = nodes.groupBy(F.coalesce(*cohort_cases, F.lit(0)).alias("band")).agg(
        F.count("*").alias("size"),
        F.array(*(_count_present(nodes, name) for name in fields)).alias("present"),
    )
    zero_row = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(cohorts[-1]), F.lit(0), F.lit([0] * len(fields))
    )
    field_counts = (
        record(field=F.lit(name), n=F.col("present")[i])
        for i, name in enumerate(fields)
    )
    return (
        band_counts.union(zero_row)
        .withColumn("min_degree", F.explode(F.lit(cohorts)))
        .filter(F.col("min_degree") <= F.col("band"))
        .select("min_degree", "size", F.inline(F.array(*field_counts)))
        .groupBy("min_degree", "field")
        .agg(
            total("size").alias("n_nodes"),
            F.try_divide(F.sum("n"), F.sum("size")).alias("share"),
        )
    )


def degree_by_layer_count(nodes: DataFrame) -> DataFrame:
    """Average the actors' stored degrees, grouped by the number of archives they appear in."""
    degree_columns = ("in_degree", "out_degree", "degree")
    return (
        nodes.filter(F.col("sources").isNotNull())
        .groupBy("len_sources")
        .agg(
            F.count("*").alias("num_people"),
            *(F.avg(c).alias(f"mean_{c}") for c in degree_columns),
        )
    )
