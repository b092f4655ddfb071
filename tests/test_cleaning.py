"""Tests for cleaning and reshaping options. The defaults are checked against SQL elsewhere."""

from __future__ import annotations

import pytest

from letterweave.conventions import Conventions
from letterweave.operators import cleaning, extraction, reshaping, triples
from letterweave.plans.cleaning import clean_letter_edges
from letterweave.sources.tables import read_table
from tests.builders import letter, statement, table, write_data_folder
from tests.compare import assert_rows

CUSTOM_CONVENTIONS = Conventions(
    alias_suffix=" (scans)",
    aliases={"Old name": "X"},
    sentinels={"fonds": "?", "gender": "-"},
    authorities={"register_link": "register.example/"},
)


def test_unlabelled_layers_are_reported_and_raise_in_strict_mode(
    spark, tmp_path, caplog
):
    data_dir = write_data_folder(
        tmp_path / "data",
        letter_edges=[
            letter("1", "a", "b", "X (Word files)"),
            letter("2", "a", "b", "Y"),
        ],
        source_labels=[{"datasource": "X", "short_label": "x"}],
    )
    output_dir = tmp_path / "clean"
    with pytest.raises(cleaning.UnlabelledLayerError, match="'Y'$"):
        clean_letter_edges(spark, data_dir, str(output_dir), strict=True)
    assert not output_dir.exists()
    assert_rows(
        clean_letter_edges(spark, data_dir, str(output_dir))[["short_sources"]],
        [("x",), (None,)],
    )
    assert_rows(
        read_table(spark, str(output_dir), name="unlabelled_layers"), [("Y", 1)]
    )
    assert "without a short label include 'Y'" in caplog.text


def test_cleaning_applies_custom_conventions(spark):
    rows = [
        letter("1", "a", "b", "Old name", fonds="?"),
        letter("2", "a", "b", "X (scans)"),
    ]
    edges = cleaning.clean_edges(
        table(spark, "letter_edges", rows),
        table(spark, "source_labels"),
        CUSTOM_CONVENTIONS,
    )
    assert_rows(edges.select("datasource", "fonds"), [("X", None), ("X", None)])

    node = {
        "gender": "-",
        "links": "x;register.example/1",
        "sources": "Old name;Y;X (scans)",
    }
    nodes = cleaning.clean_nodes(
        table(spark, "actor_nodes", [node]), CUSTOM_CONVENTIONS
    )
    merged = cleaning.merge_aliases(nodes, "sources", CUSTOM_CONVENTIONS)
    assert_rows(
        merged.select("gender", "register_link", "sources"),
        [(None, ["register.example/1"], ["X", "Y"])],
    )


def test_union_extracts_aligns_schemas_and_casts_to_string(spark):
    extracts = [
        spark.sql("SELECT 1850 year"),
        spark.sql("SELECT DATE'1850-03-07' sent, '?' year"),
    ]
    assert_rows(
        reshaping.union_extracts(extracts), [("1850", None), ("?", "1850-03-07")]
    )


def test_deduplication_by_key_is_deterministic(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 2), ('a', 1), (NULL, 4), (NULL, 3) AS t(key, n)"
    )
    assert_rows(reshaping.distinct_rows(df, ["key"]), [("a", 1), (None, 3)])


def test_extracts_datasources_after_abbreviating_full_iris(spark):
    base_iri = "http://kg.example/"
    namespaces = {
        ":": base_iri,
        "rdf:": f"{base_iri}rdf#",
        "dct:": f"{base_iri}dct/",
        "skos:": f"{base_iri}skos#",
    }
    rows = [
        statement("r", f"{base_iri}rdf#type", f"{base_iri}MetadataRecord"),
        statement("r", f"{base_iri}dct/source", f"{base_iri}archive"),
        statement(
            f"{base_iri}archive",
            f"{base_iri}skos#prefLabel",
            f"{base_iri} papers",
            "en",
        ),
    ]
    graph = triples.abbreviate_iris(table(spark, "triples", rows), namespaces)
    assert_rows(
        extraction.list_datasources(graph), [(":archive", f"{base_iri} papers")]
    )
