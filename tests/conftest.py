from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from letterweave.session import build_session
from tests import builders, odd_collection

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Tests run thousands of tiny queries, for which the C2 JIT compiler costs more than it saves.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark():
    # Asia/Manila is far from UTC and skipped a day in 1844, which exposes time zone dependencies.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Manila",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def moved(configure, monkeypatch):
    """Count the rows ``broadcast`` and ``shuffled`` by a test's Parquet writes."""
    configure("spark.sql.adaptive.enabled", "false")
    row_counts = Counter()
    original_write = DataFrameWriter.parquet
    exchange_metrics = {
        "BroadcastExchange": ("broadcast", "numOutputRows"),
        "Exchange": ("shuffled", "shuffleRecordsWritten"),
    }

    def collect_metrics(node) -> None:
        if node.nodeName() in exchange_metrics:
            kind, metric = exchange_metrics[node.nodeName()]
            row_counts[kind] += node.longMetric(metric).value()
        for i in range(node.children().size()):
            collect_metrics(node.children().apply(i))

    def write_with_metrics(writer, path: str) -> None:
        original_write(writer, path)
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        collect_metrics(plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return row_counts


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return builders.write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_collection.tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))
