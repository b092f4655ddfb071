"""Data quality reports on letter dates, for curators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.functions.dates import OTHER, format_pattern, year_span
from letterweave.functions.values import true_condition_names
from letterweave.operators.cleaning import normalize_dates
from letterweave.operators.layers import LAYER
from letterweave.operators.shuffles import lookup


def date_dictionary(edges: DataFrame, *group_columns: str) -> DataFrame:
    """Return distinct raw dates per ``group_columns`` with their type, normalized value and count.

    Rows are aggregated first, so each distinct string is parsed once per group.
    """
    raw_date_counts = (
        edges.filter(F.col("date").isNotNull())
        .groupBy(*group_columns, "date")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("raw_date", F.col("date"))
    )
    return normalize_dates(raw_date_counts).select(
        *group_columns, "raw_date", "date_type", "date", "n_rows"
    )


def unparsed_date_patterns(edges: DataFrame) -> DataFrame:
    """Return the format patterns of unparseable raw dates per layer, with an example of each."""
    return (
        date_dictionary(edges, LAYER)
        .filter(F.col("date_type") == OTHER)
        .groupBy(LAYER, format_pattern(F.col("date")).alias("pattern"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("date").alias("n_values"),
            F.min("date").alias("example"),
        )
    )


def date_year_conflicts(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Flag letters whose cleaned date is reversed or conflicts with ``year`` or the sender's lifespan."""
    lifespans = (
        nodes.filter(F.col("birthyear").isNotNull() | F.col("deathyear").isNotNull())
        .groupBy(F.col("person").alias("source"))
        .agg(F.min("birthyear").alias("born"), F.max("deathyear").alias("died"))
    )
    first_year, last_year = year_span(F.col("date_type"), F.col("date"))
    year = F.when(F.col("year").rlike(r"\A\d{4}\z"), F.col("year").try_cast("int"))
    spans = edges.select(
        "evt",
        "source",
        year.alias("year"),
        first_year.alias("first"),
        last_year.alias("last"),
    ).filter(F.col("first").isNotNull())

    is_valid_range = F.col("first") <= F.col("last")
    issues = {
        "reversed_range": ~is_valid_range,
        "year_outside": is_valid_range
        & ~F.col("year").between(F.col("first"), F.col("last")),
        "before_birth": is_valid_range & (F.col("last") < F.col("born")),
        "after_death": is_valid_range & (F.col("first") > F.col("died")),
    }
    return (
        lookup(spans, lifespans, ["source"], "left")
        .select("evt", F.explode(true_condition_names(issues)).alias("issue"))
        .distinct()
    )
