from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from letterweave.sources import folders, schemas
from letterweave.sources.readers import DataFolder, read_edges, read_graph, read_nodes
from letterweave.sources.schemas import SchemaError
from letterweave.sources.scratch import (
    ScratchDir,
    materialize_with_stats,
    temporary_tables,
)
from letterweave.sources.tables import (
    read_table,
    save_table,
    save_table_once,
    save_tables,
)
from tests.compare import assert_rows


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def make_failing_df(spark):
    return spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())


def write_test_table(spark, path: str, columns: str) -> str:
    spark.sql(f"SELECT {columns}").write.parquet(path)
    return path


def test_overwrite_does_not_affect_existing_readers(spark, path):
    previous_df = save_table(spark.range(2), path)
    save_table(previous_df.select((F.col("id") + 5).alias("id")), path)
    assert_rows(read_table(spark, path), [(5,), (6,)])
    assert_rows(previous_df, [(0,), (1,)])


def test_failed_multi_table_write_keeps_previous_version(spark, path):
    save_tables({"a": spark.range(1), "b": spark.range(1)}, path)
    with pytest.raises(PySparkException):
        save_tables({"a": spark.range(5), "b": make_failing_df(spark)}, path)
    assert_rows(read_table(spark, path, name="a"), [(0,)])


def test_save_table_once_rebuilds_incomplete_and_reuses_committed_table(spark, path):
    with pytest.raises(PySparkException):
        save_table_once(spark, path, lambda: make_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    assert_rows(save_table_once(spark, path, lambda: spark.range(1)), [(0,)])
    assert_rows(save_table_once(spark, path, lambda: make_failing_df(spark)), [(0,)])


def test_save_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_partitioned_table_round_trips(spark, path):
    df = spark.sql("VALUES ('007', 1), ('a/b', 2), ('', 3), (NULL, 4) AS t(layer, n)")
    for saved_df in (
        save_table(df, path, partition_by=["layer"]),
        read_table(spark, path),
    ):
        assert saved_df.dtypes == df.dtypes
        assert_rows(saved_df, df)


def test_read_graph_unions_partitioned_and_unpartitioned_inputs(spark, odd_data, path):
    data = DataFolder(spark, odd_data)
    save_table(data.triples(), path, partition_by=["p"])
    graph = read_graph(spark, path, data.path("vocab_triples"))
    assert_rows(graph.select(*schemas.TRIPLES.names), data.graph())


def test_read_edges_maps_column_roles_and_keeps_extra_columns(spark, path):
    write_test_table(
        spark, path, "'e' id, 'a' `from.id`, 'b' target, 'X' source, 3 pages"
    )
    edges = read_edges(
        spark, path, {"evt": "id", "source": "from.id", "datasource": "source"}
    )
    assert edges.columns == [*schemas.EDGE_COLUMNS, "pages"]
    assert_rows(edges, [("e", None, "X", None, None, "a", "b", None, None, None, 3)])


def test_optional_columns_are_cast_to_schema_type(spark, path):
    write_test_table(
        spark, path, "'e' evt, 'a' source, 'b' target, 'X' datasource, 1850 year"
    )
    assert read_edges(spark, path).first().year == "1850"


@pytest.mark.parametrize(
    ("read", "columns", "roles", "complaint"),
    [
        (read_edges, "'e' evt, 'a' source, 'X' datasource", None, "target is missing"),
        (read_nodes, "'a' person", None, "sources is missing"),
        (read_nodes, "1 person, 'X' sources", None, "person is int, not string"),
        (read_nodes, "'a' person, 'X' sources", {"label": "name"}, "name is missing"),
        (
            read_nodes,
            "'a' person, 'X' sources",
            {"actor": "person"},
            "none of the roles",
        ),
        (
            read_nodes,
            "'a' person, 'X' sources",
            {"label": "person"},
            "person has two roles",
        ),
    ],
)
def test_invalid_columns_or_roles_raise_schema_error(
    spark, path, read, columns, roles, complaint
):
    with pytest.raises(SchemaError, match=complaint):
        read(spark, write_test_table(spark, path, columns), roles)


def test_scratch_tables_use_checkpoint_folder_and_are_discarded_individually(spark):
    scratch = ScratchDir(spark, "test")
    retained_table = scratch.save(spark.range(3), total=F.sum("id"))
    discarded_table = scratch.save(spark.range(1))
    file = Path(urlparse(discarded_table.rows.inputFiles()[0]).path)
    assert file.is_relative_to(urlparse(folders.get_checkpoint_folder(spark)).path)
    scratch.discard(discarded_table)
    assert not file.exists()
    assert (retained_table.metrics, retained_table.rows.count()) == (
        {"count": 3, "total": 3},
        3,
    )


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    outer_scratch = ScratchDir(spark, "test")
    with temporary_tables():
        inner_df = materialize_with_stats(spark.range(3))
        result = outer_scratch.save(inner_df)
        file = inner_df.inputFiles()[0]
    assert not folders.exists(spark, file) and result.rows.count() == 3


def test_checkpoint_folder_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=cluster_context
    )
    assert folders.get_checkpoint_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
