"""Cleaning steps for the edge and node snapshots. Every step preserves all rows without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from letterweave.conventions import (
    AUTHORITIES,
    DEFAULT_CONVENTIONS,
    SENTINELS,
    Conventions,
)
from letterweave.functions import dates
from letterweave.functions.values import canonical_name, non_empty, split_list
from letterweave.operators.layers import LAYER, SHORT_LABEL

log = logging.getLogger(__name__)

LIST_COLUMNS = ("occupations", "links", "sources")
COUNT_COLUMNS = ("out_degree", "in_degree", "num_correspondences")
NAMES_IN_MESSAGE = 10


class UnlabelledLayerError(ValueError):
    """Raised when the edges contain an archive that has no short label."""


def merge_aliases(
    rows: DataFrame, column: str = LAYER, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Replace archive aliases with canonical names in a string or string array column."""

    def canonicalize(name: Column) -> Column:
        return canonical_name(name, conventions.alias_suffix, conventions.aliases)

    if isinstance(rows.schema[column].dataType, ArrayType):
        return rows.withColumn(
            column, F.array_distinct(F.transform(column, canonicalize))
        )
    return rows.withColumn(column, canonicalize(F.col(column)))


def null_sentinels(
    rows: DataFrame, sentinels: Mapping[str, str] = SENTINELS
) -> DataFrame:
    """Replace exact matches of each column's sentinel with null. Sentinels inside lists are kept."""
    columns = [name for name in sentinels if name in rows.columns]
    return rows.withColumns(
        {name: F.nullif(name, F.lit(sentinels[name])) for name in columns}
    )


def add_short_labels(
    rows: DataFrame, labels: DataFrame, layer: str = LAYER, or_own_name: bool = False
) -> DataFrame:
    """Add ``short_sources``. Unlabelled archives get null, or their name if ``or_own_name`` is set."""
    label_lookup = labels.select(
        F.col(LAYER).alias(layer), F.col("short_label").alias("_label")
    )
    label = F.coalesce("_label", layer) if or_own_name else F.col("_label")
    other_columns = [name for name in rows.columns if name != SHORT_LABEL]
    return rows.join(label_lookup, layer, "left").select(
        *other_columns, label.alias(SHORT_LABEL)
    )


def unlabelled_layers(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the archives in ``edges`` that have no short label, with their row counts."""
    return (
        edges.groupBy(LAYER)
        .agg(F.count("*").alias("n_rows"))
        .join(labels, LAYER, "anti")
    )


def report_unlabelled(unlabelled: DataFrame, strict: bool = False) -> None:
    """Warn about any ``unlabelled_layers``, or raise ``UnlabelledLayerError`` if ``strict`` is set."""
    examples = [row[LAYER] for row in unlabelled.orderBy(LAYER).take(NAMES_IN_MESSAGE)]
    if not examples:
        return
    message = f"archives without a short label include {', '.join(map(repr, examples))}"
    if strict:
        raise UnlabelledLayerError(message)
    log.warning(message)


def normalize_dates(rows: DataFrame, label_missing: bool = False) -> DataFrame:
    """Normalize ``date`` and add its precision as ``date_type``.

    Null dates get a null type, or ``MISSING`` if ``label_missing`` is set. This is not idempotent,
    so apply it only to raw dates: the normalized day format is not a recognised input format.
    """
    classified_date = dates.classify_date(
        F.col("_text"), F.col("_timeless"), F.col("_day")
    )
    other_columns = [name for name in rows.columns if name not in ("date", "date_type")]
    # The single-element generator blocks predicate pushdown. Without it, each downstream filter
    # would re-evaluate the parsing expressions.
    parsed = (
        rows.withColumn("_text", dates.strip_whitespace(F.col("date")))
        .withColumn("_timeless", dates.strip_midnight(F.col("_text")))
        .withColumn("_day", dates.to_year_month_day(F.col("_timeless")))
        .withColumn("_day", dates.try_parse_date(F.col("_day")).cast("string"))
        .select(*other_columns, F.inline(F.array(classified_date)))
    )
    if label_missing:
        parsed = parsed.fillna({"date_type": dates.MISSING})
    return parsed.select(
        *(name for name in rows.columns if name != "date_type"), "date_type"
    )


def split_lists(nodes: DataFrame, columns: Sequence[str] = LIST_COLUMNS) -> DataFrame:
    """Split delimited string columns into arrays."""
    return nodes.withColumns({name: split_list(name) for name in columns})


def add_list_lengths(
    nodes: DataFrame, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Add ``len_<column>`` for each array column; null for a null array."""
    return nodes.withColumns(
        {f"len_{name}": F.array_size(name).cast("bigint") for name in columns}
    )


def fill_zero_counts(
    nodes: DataFrame, columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Fill null counts with 0, since publishers omit zero counts."""
    return nodes.fillna(0, list(columns))


def add_total_degree(nodes: DataFrame) -> DataFrame:
    """Add ``degree``, the sum of the stored in-degree and out-degree."""
    return nodes.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def add_authority_links(
    nodes: DataFrame, authorities: Mapping[str, str] = AUTHORITIES
) -> DataFrame:
    """Add one column per authority containing its matching ``links``, or null if none match."""

    def filter_links(marker: str) -> Column:
        return non_empty(F.filter("links", lambda link: link.contains(marker)))

    return nodes.withColumns(
        {name: filter_links(marker) for name, marker in authorities.items()}
    )


def clean_edges(
    edges: DataFrame, labels: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Merge aliases, replace sentinels with null, add short labels, and normalize dates."""
    edges = null_sentinels(
        merge_aliases(edges, LAYER, conventions), conventions.sentinels
    )
    return normalize_dates(add_short_labels(edges, labels))


def clean_nodes(
    nodes: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Split lists, fill null counts, add degree and authority links, and replace sentinels with null.

    Aliases in ``sources`` are left unchanged; call ``merge_aliases`` to resolve them.
    """
    nodes = add_total_degree(fill_zero_counts(add_list_lengths(split_lists(nodes))))
    nodes = add_authority_links(nodes, conventions.authorities)
    return null_sentinels(nodes, conventions.sentinels)
