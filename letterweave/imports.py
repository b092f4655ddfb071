"""Ingestion workflows that convert endpoint dumps and responses into input tables for the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.conventions import DEFAULT_CONVENTIONS, Conventions
from letterweave.operators import cleaning, completeness, responses
from letterweave.operators.shuffles import task_count
from letterweave.operators.triples import abbreviate_iris
from letterweave.sources import schemas
from letterweave.sources.ntriples import read_ntriples
from letterweave.sources.scratch import ScratchDir, cached
from letterweave.sources.tables import save_table
from letterweave.vocabulary import STANDARD_NAMESPACES


def import_graph_dump(
    spark: SparkSession,
    paths: Sequence[str],
    namespaces: Mapping[str, str],
    output: str,
) -> DataFrame:
    """Load N-Triples files into the data directory ``output`` and return the deduplicated triples.

    IRIs in ``namespaces`` or the standard namespaces are abbreviated to prefixed names. Triples are
    partitioned by predicate, and malformed lines are written to the ``rejected`` table.
    """
    scratch = ScratchDir(spark, "dump")
    is_valid = F.col("reason").isNull()
    parsed = read_ntriples(spark, *paths).withColumn(
        "line", F.when(~is_valid, F.col("line"))
    )
    lines = scratch.save(abbreviate_iris(parsed, {**STANDARD_NAMESPACES, **namespaces}))
    triples = lines.rows.filter(is_valid).select(*schemas.TRIPLES.names)
    save_table(
        lines.rows.filter(~is_valid).select("file", "line", "reason"),
        f"{output}/rejected",
    )
    # The vocabulary table is empty because a dump includes its labels with the other triples.
    save_table(triples.limit(0), f"{output}/vocab_triples.parquet")
    # Range partitioning spreads skewed predicates across tasks and limits the files each writes.
    partitioned = triples.repartitionByRange(
        task_count(spark, lines.count), "p", "s", "o"
    )
    saved = save_table(
        partitioned.distinct(), f"{output}/triples.parquet", partition_by=["p"]
    )
    scratch.keep_only()
    return saved


def summarize_responses(
    documents: DataFrame,
    labels: DataFrame,
    output: str,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Save responses as ``<output>/edges``, ``nodes`` and ``rejected``, and summarize each archive.

    Rows from retried requests are deduplicated.
    """
    with (
        cached(responses.letter_rows(documents)) as letters,
        cached(responses.actor_rows(documents)) as actors,
    ):
        deduped = (
            responses.filter_valid_bindings(letters)
            .select(*schemas.EDGE_COLUMNS)
            .distinct()
        )
        rejected_rows = responses.rejected(letters).union(responses.rejected(actors))
        edges = save_table(deduped, f"{output}/edges")
        nodes = save_table(responses.join_actor_rows(actors), f"{output}/nodes")
        save_table(rejected_rows, f"{output}/rejected")
    return completeness.snapshot_summary(
        cleaning.clean_edges(edges, labels, conventions),
        cleaning.clean_nodes(nodes, conventions),
        labels,
        F.count_distinct("year").alias("years"),
    )
