"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT, LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
    ),
    "labels": pa.schema(dict(doc_id=LONG, toxic=pa.int32())),
    "pages": pa.schema(dict(page_id=LONG, url=TEXT, html=TEXT)),
    "embeddings": pa.schema(dict(vec_id=LONG, embedding=pa.list_(pa.float32()))),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row set size hash rank content lines page band copies kept count a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri bo de fa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    long_text = generate_text(1, 60_000)
    return [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "One",
        "o n e ",
        "two words",
        "TWO\nwords",
        "ÉCOLE école İstanbul K     \x1c \x00 日本語 👩‍👩‍👧",
        "it's <|endoftext|> they'll<|endoftext|><|endoftext|>  12 345\n\n\n  x",
        "CC BY-NC cc by nc, cc by; Under the MIT License under the mit apache license version 2.0",
        "a" * 50_000,
        long_text,
        apply_random_edits(long_text, 2, 50),
        long_text.replace(" ", "  "),
        *(
            f"{generate_text(n, 30)}\n\n Accept cookies\r\n{generate_text(-n, 9)}"
            for n in range(10, 40)
        ),
    ]


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    sources = ["b", "a", None, "B", "é"]
    vectors = [[rng.gauss(0, 1) * (1 + n % 7) for _ in range(4)] for n in range(150)]
    vectors += [[1.0] * 4] * 100 + [None, [None, 1, 1, 1], [0.0] * 4]
    vectors += [[float(non_finite), 1, 1, 1] for non_finite in ("nan", "inf", "-inf")]
    return {
        "documents": [
            (n, text, None, sources[n % 5], None)
            for n, text in enumerate(make_edge_case_texts())
        ],
        "labels": [(n, [0, 0, 1, None][n % 4]) for n in range(60)],
        "pages": [(0, None, None), (1, "u", ""), (2, "u", "<article><p>Only this.")],
        "embeddings": [(n * 25 - 100, vector) for n, vector in enumerate(vectors)],
    }


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct_type = spark.createDataFrame([], schema).schema
    columns = zip(*rows) if rows else [[]] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=struct_type.names), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
