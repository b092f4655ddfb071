"""Streaming ingestion of saved query responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from letterweave.functions.dates import to_utc_date
from letterweave.functions.terms import typed_term
from letterweave.operators.responses import load_bindings
from letterweave.sources.schemas import INTEGER, TEXT, schema_of
from letterweave.streaming.runtime import BatchOutput, read_stream, run_available_now

BINDING = "binding"
EMPTY = "empty"
REJECTED = "rejected"

DAILY_COUNTS = schema_of(
    fetch_day=DateType(),
    request=TEXT,
    documents=INTEGER,
    bad_documents=INTEGER,
    bindings=INTEGER,
)


def decode_response_rows(responses: DataFrame) -> DataFrame:
    """Return one row per binding, with typed ``terms``, and one per empty or rejected response."""
    outcome = (
        F.when(F.col("position").isNotNull(), BINDING)
        .when(F.col("reason").isNotNull(), REJECTED)
        .otherwise(EMPTY)
    )
    return load_bindings(responses).select(
        "doc_id",
        "fetched_at",
        "position",
        F.transform_values("binding", lambda _, term: typed_term(term)).alias("terms"),
        "reason",
        outcome.alias("outcome"),
        "request",
    )


def _update_daily_counts(counts: DataFrame, decoded: DataFrame) -> DataFrame:
    """Add decoded rows to the document, rejection and binding counts per UTC day and request."""
    increments = decoded.select(
        to_utc_date("fetched_at"),
        # Empty partition values are read back as null. A request is never null, so restore "".
        F.coalesce("request", F.lit("")),
        (F.coalesce("position", F.lit(1)) == 1).cast("bigint"),
        (F.col("outcome") == REJECTED).cast("bigint"),
        (F.col("outcome") == BINDING).cast("bigint"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("documents", "bad_documents", "bindings")
    )
    return counts.union(increments).groupBy("fetch_day", "request").agg(*sums)


def ingest_responses(responses: DataFrame, path: str) -> DataFrame:
    """Decode a stream's new responses into ``<path>/store`` and return the daily counts.

    The store is partitioned by outcome and request. A second stream over the store computes the
    counts, so each body is parsed once and the counts always match the stored rows.
    """
    spark = responses.sparkSession
    store_path = f"{path}/store"
    decoded = decode_response_rows(responses)
    writer = decoded.writeStream.format("parquet").partitionBy("outcome", "request")
    run_available_now(spark, writer.option("path", store_path), f"{path}/checkpoint")

    output = BatchOutput(spark, f"{path}/counts")
    output.run(
        read_stream(spark, store_path, decoded.schema),
        lambda batch, _: {
            "counts": _update_daily_counts(output.latest("counts", DAILY_COUNTS), batch)
        },
    )
    return output.latest("counts", DAILY_COUNTS)


def read_bindings(spark: SparkSession, path: str, request: str) -> DataFrame:
    """Read the decoded bindings that ``ingest_responses`` stored for one request."""
    partition_filter = (F.col("outcome") == BINDING) & (F.col("request") == request)
    return (
        spark.read.parquet(f"{path}/store")
        .filter(partition_filter)
        .select("doc_id", "position", "terms")
    )


def read_rejected_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id`` and ``reason`` of each response that ``ingest_responses`` rejected."""
    decoded = spark.read.parquet(f"{path}/store")
    return decoded.filter(F.col("outcome") == REJECTED).select("doc_id", "reason")
