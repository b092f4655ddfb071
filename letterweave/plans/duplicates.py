"""Jobs that detect and merge duplicate letters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY, YEAR, YEAR_RANGE
from letterweave.operators import duplicates, verdicts
from letterweave.operators.layers import LAYER
from letterweave.plans.inputs import dated_edges
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder
from letterweave.sources.scratch import temporary_tables
from letterweave.sources.tables import new_version, save_table, write_parquet


def duplicate_candidates(
    spark: SparkSession,
    data_dir: str,
    date_type: str = YEAR_RANGE,
    compare: Sequence[str] = (),
    within_layer: bool = False,
    layer: str = LAYER,
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Find duplicate candidates at the given date precision (year ranges by default)."""
    edges = dated_edges(spark, data_dir)
    return duplicates.duplicate_candidates(
        edges, date_type, compare, within_layer, layer, aggregates
    )


def duplicate_candidates_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-archive candidates matching on sender, recipient and day, with their places."""
    edges = dated_edges(spark, data_dir)
    return duplicates.duplicate_candidates(
        edges, DAY, compare=duplicates.CANDIDATE_DETAIL_FIELDS
    )


def duplicate_candidates_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-archive candidates matching on sender, recipient and a year-only date."""
    return duplicates.duplicate_candidates(dated_edges(spark, data_dir), YEAR)


def duplicate_candidates_same_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day candidates within and across archives, and count their distinct letters."""
    edges = dated_edges(spark, data_dir).select(
        "date_type", *duplicates.GROUP, LAYER, "evt"
    )
    n_letters = F.count_distinct("evt").alias("n_letters")
    groups = duplicates.duplicate_candidates(
        edges, DAY, within_layer=True, aggregates=[n_letters]
    )
    return groups.select(
        *duplicates.GROUP, "n_rows", "n_letters", "num_datasource", "datasources"
    )


def duplicate_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs for each pair of archives, at day and year precision."""
    return duplicates.duplicate_source_pairs(dated_edges(spark, data_dir))


def duplicate_pair_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all candidate groups and pairs, at day and year precision."""
    return duplicates.duplicate_pair_total(dated_edges(spark, data_dir))


def duplicate_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the places and language of same-day candidates for each pair of archives."""
    return duplicates.duplicate_field_agreement(dated_edges(spark, data_dir))


def mixed_precision_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imprecisely dated letters with a day-precision candidate in another archive."""
    return duplicates.mixed_precision_duplicates(dated_edges(spark, data_dir))


def merge_duplicate_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate letters across archives and save the merged catalogue."""
    with temporary_tables():
        catalogue = duplicates.merge_duplicate_letters(dated_edges(spark, data_dir))
        return save_table(catalogue, output or new_work_folder(spark, "catalogue"))


def duplicate_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matching rule's precision and recall against curator verdicts."""
    curator_verdicts = DataFolder(spark, data_dir).verdicts()
    return verdicts.duplicate_rule_accuracy(
        curator_verdicts, dated_edges(spark, data_dir)
    )


def withdraw_confirmed_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove curator-confirmed duplicates from the edge snapshot and save it.

    The ``withdrawn`` table, saved alongside ``edges``, maps each duplicate to the retained letter.
    """
    data = DataFolder(spark, data_dir)
    path = output or new_work_folder(spark, "edges")
    with temporary_tables(), new_version(spark, path) as folder:
        withdrawn = verdicts.find_confirmed_duplicates(data.verdicts(), data.edges())
        withdrawn = write_parquet(withdrawn, f"{folder}/withdrawn")
        return write_parquet(
            verdicts.remove_withdrawn_letters(data.edges(), withdrawn),
            f"{folder}/edges",
        )
