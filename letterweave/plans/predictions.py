"""Machine learning jobs for missing-value imputation and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.learning import duplicate_pairs, languages, proxies, years
from letterweave.plans.inputs import dated_edges, layered_edges
from letterweave.sources.readers import DataFolder


def score_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on curators' verdicts and predict each candidate pair's duplicate probability."""
    verdicts = DataFolder(spark, data_dir).verdicts()
    return duplicate_pairs.score_duplicate_pairs(verdicts, dated_edges(spark, data_dir))


def impute_letter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each letter's language from its correspondents, fonds, archive and place."""
    return languages.impute_letter_language(layered_edges(spark, data_dir))


def estimate_letter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each letter's year from its correspondents' other letters and lifetimes."""
    nodes = DataFolder(spark, data_dir).nodes()
    return years.estimate_letter_year(dated_edges(spark, data_dir), nodes)


def match_actor_proxies(
    spark: SparkSession, data_dir: str, min_confidence: float = proxies.MIN_CONFIDENCE
) -> DataFrame:
    """Predict the canonical actor for each proxy (an archive-specific actor record)."""
    return proxies.match_actor_proxies(
        DataFolder(spark, data_dir).graph(), min_confidence
    )
