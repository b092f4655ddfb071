"""Tests that the triples needed for extraction are selected without sorting the graph."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from letterweave import vocabulary as v
from letterweave.operators.triples import (
    read_predicate_partitions,
    get_proxy_statements,
)
from tests.builders import statement, table
from tests.compare import assert_rows

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_uses_enough_concurrent_writers_to_avoid_sort(
    spark, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path: str) -> None:
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_KEY)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    triples = [(f"s{n}", p, f"o{n}") for n in range(50) for p in "abcd"]
    partitions_df = read_predicate_partitions(
        table(spark, "triples", (statement(*triple) for triple in triples)),
        {"a", "b", "c"},
    )
    assert_rows(
        partitions_df.select("s", "p", "o"),
        [triple for triple in triples if triple[1] != "d"],
    )
    assert writer_limits == [4]
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"


def test_proxy_statements_join_avoids_sort(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    triples = [("x", v.PROXY_FOR, "a"), ("x", v.SOURCE, "X"), ("letter", v.SOURCE, "X")]
    graph = table(
        spark, "triples", (statement(*triple) for triple in triples + triples[:1])
    )
    statements_df = get_proxy_statements(graph, [v.SOURCE])
    assert_rows(statements_df, [("a", "x", v.SOURCE, "X")])
    assert "Sort" not in statements_df._jdf.queryExecution().executedPlan().toString()
