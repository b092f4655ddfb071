from __future__ import annotations

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpora.write_folder(
        tmp_path_factory.mktemp("odd-corpus"), **corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_folder(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["medium_data", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-data code paths: disable auto-broadcast joins and lower the salting threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "5")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    monkeypatch.setattr("letterweave.operators.shuffles.SALT_ROWS", 10)
