"""Builders for small test tables. Rows are dicts, and omitted columns default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letterweave.sources import schemas

SCHEMAS = {
    "triples": schemas.TRIPLES,
    "vocab_triples": schemas.TRIPLES,
    "result_docs": schemas.RESPONSES,
    "letter_edges": schemas.EDGES,
    "actor_nodes": schemas.NODES,
    "letter_feed": schemas.FEED,
    "actor_lists": schemas.ACTOR_LISTS,
    "duplicate_reviews": schemas.VERDICTS,
    "source_labels": schemas.LABELS,
}


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def add_file(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table in a data folder."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows), table_dir / f"part-{part_number}.parquet"
    )


def write_data_folder(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all tables to a data folder and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_file(folder, name, rows.get(name, ()))
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def letter(
    evt: str, source: str | None, target: str | None, layer: str = "X", **more
) -> dict:
    return {"evt": evt, "source": source, "target": target, "datasource": layer, **more}


def make_letters(links: Iterable[tuple]) -> list[dict]:
    """Build one letter per (sender, recipient) or (sender, recipient, layer) tuple."""
    return [letter(f"e{i}", *link) for i, link in enumerate(links)]


def statement(
    s: str, p: str, o: str, lang: str | None = None, datatype: str | None = None
) -> dict:
    kind = "literal" if lang or datatype else "uri"
    return {"s": s, "p": p, "o": o, "o_kind": kind, "datatype": datatype, "lang": lang}


def term(value: str, datatype: str | None = None) -> dict:
    return {"type": "literal", "value": value} | (
        {"datatype": datatype} if datatype else {}
    )


def response_body(*bindings: dict) -> str:
    return json.dumps({"head": {"vars": []}, "results": {"bindings": list(bindings)}})
