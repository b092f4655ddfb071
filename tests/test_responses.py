from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.types import StructType

from letterweave.functions.terms import XSD_NAMESPACE
from letterweave.operators import responses
from letterweave.plans.responses import load_actor_results, load_letter_results
from letterweave.sources.readers import read_response_files
from letterweave.sources.tables import read_table
from tests.builders import response_body, table, term, write_data_folder
from tests.compare import assert_rows

TERMS = [
    ("xsd:integer", "42", 42),
    ("xsd:integer", "-9223372036854775808", -(2**63)),
    ("xsd:integer", "9223372036854775808", None),
    ("xsd:integer", "3.0", None),
    ("xsd:integer", "42\n", None),
    ("xsd:decimal", "1.5", 1.5),
    ("xsd:decimal", "1e3", None),
    ("xsd:date", "1850-03-07", date(1850, 3, 7)),
    ("xsd:date", "1850-02-31", None),
    ("xsd:dateTime", "1850-03-07T12:00:00", date(1850, 3, 7)),
    ("xsd:dateTime", "1850-02-31T00:00:00", date(1850, 2, 28)),
    ("xsd:dateTime", "1850-03-07T12:00:00Z", date(1850, 3, 28)),
    ("xsd:dateTime", "1850-00-00T00:00:00", None),
    ("xsd:string", "a;b;", ["a", "b", ""]),
    ("xsd:gYear", "1850\x01", "1850\x01"),
    (None, "a\x01b", "a?b"),
]


def documents(*bodies: str | None, request: str = "letters") -> list[dict]:
    return [
        {"doc_id": i, "request": request, "body": body} for i, body in enumerate(bodies)
    ]


def test_terms_are_decoded_by_datatype(spark):
    body = response_body(*({"x": term(text, datatype)} for datatype, text, _ in TERMS))
    decoded_df = responses.decode_terms(table(spark, "result_docs", documents(body)))
    rows = decoded_df.orderBy("position").collect()
    non_null_values = [
        [value for value in row[4:] if value is not None] for row in rows
    ]
    assert non_null_values == [
        [] if value is None else [value] for _, _, value in TERMS
    ]


def test_datatypes_can_be_full_iris(spark):
    body = response_body({"x": term("7", f"{XSD_NAMESPACE}integer")})
    decoded_df = responses.decode_terms(table(spark, "result_docs", documents(body)))
    assert decoded_df.first().int_value == 7


def test_malformed_bindings_do_not_affect_valid_bindings(spark):
    body = response_body(
        5, None, {"evt": term("e")}, {"date": "x", "evt": term("f"), "year": []}
    )
    letters_df = responses.letter_rows(table(spark, "result_docs", documents(body)))
    assert_rows(
        letters_df.select("position", "evt"), [(1, None), (2, None), (3, "e"), (4, "f")]
    )


@pytest.mark.parametrize(
    ("load", "request_name"),
    [(load_letter_results, "letters"), (load_actor_results, "actor_info")],
)
def test_invalid_responses_are_rejected_with_reason(
    spark, tmp_path, load, request_name
):
    # All bodies except the first are intentionally malformed.
    valid_body = response_body()
    bodies = [
        valid_body,
        None,
        valid_body[:-1],
        valid_body + valid_body,
        f'{valid_body},"x":1',
        f'null,"document":{valid_body}',
    ]
    bodies += [
        valid_body + ',"complete":true}<html>',
        valid_body + ',{"seal":""}]',
        '{"error": 1}',
        "[]",
    ]
    docs = documents(*bodies, request=request_name)
    output = str(tmp_path / "output")
    load(spark, write_data_folder(tmp_path / "data", result_docs=docs), output)
    reasons = (
        [responses.NO_BODY] + [responses.NOT_JSON] * 6 + [responses.NO_BINDINGS] * 2
    )
    assert_rows(read_table(spark, output, name="rejected"), list(enumerate(reasons, 1)))


def test_loads_responses_from_files(spark, tmp_path):
    body = response_body({"evt": term("e"), "year": term("+1850", "xsd:integer")})
    (tmp_path / "one.json").write_text(body.replace(",", ",\n"))
    letters_df = responses.letter_rows(
        read_response_files(spark, str(tmp_path), "letters")
    )
    assert_rows(
        responses.filter_valid_bindings(letters_df).select("evt", "year"),
        [("e", "1850")],
    )


def test_bindings_to_columns_rejects_unsupported_type(spark):
    bindings_df = responses.load_bindings(table(spark, "result_docs"))
    with pytest.raises(ValueError, match="boolean"):
        responses.bindings_to_columns(bindings_df, StructType.fromDDL("flag boolean"))
