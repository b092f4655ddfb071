"""Report jobs for user-defined actor lists and layers, written to ``output`` or a work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave import studies
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder

BY_FONDS = studies.Diagnosis(
    layer="fonds",
    edge_fields=("year", "target"),
    thresholds=(2, 20, 200),
    filters={"gender": "Female"},
    aggregates=("count(DISTINCT datasource) AS num_datasource",),
)


def actor_list_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute degree and growth metrics for the actors on each researcher's list."""
    data = DataFolder(spark, data_dir)
    folder = output or new_work_folder(spark, "lists")
    return studies.actor_list_report(data.edges(), data.actor_lists(), folder)


def custom_layer_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    diagnosis: studies.Diagnosis = BY_FONDS,
) -> DataFrame:
    """Run data quality diagnostics on user-defined layers (archival collections by default)."""
    data = DataFolder(spark, data_dir)
    folder = output or new_work_folder(spark, "layers")
    return studies.custom_layer_report(data.edges(), data.nodes(), folder, diagnosis)
