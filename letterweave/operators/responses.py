"""Parse saved SPARQL endpoint responses (JSON results format) into DataFrames.

A response is valid if its body is well-formed JSON containing a ``results.bindings`` array.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from letterweave.functions import terms
from letterweave.functions.values import record
from letterweave.sources.schemas import (
    ATTRIBUTE_COLUMNS,
    BIOGRAPHY_COLUMNS,
    EDGE_COLUMNS,
    NODES,
    TEXT,
    schema_of,
)

LETTERS_REQUEST = "letters"
BIOGRAPHY_REQUEST = "actor_info"
ATTRIBUTES_REQUEST = "actor_attributes"

NO_BODY = "no body"
NOT_JSON = "not complete JSON"
NO_BINDINGS = "no array results.bindings"

TERM = schema_of(value=TEXT, datatype=TEXT)
BINDING = MapType(TEXT, TERM)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _response_schema(binding_type: DataType) -> StructType:
    return schema_of(results=schema_of(bindings=ArrayType(binding_type)), seal=TEXT)


def _parse_with_envelope(element_type: DataType) -> Column:
    """Parse the body inside a JSON array whose second element holds the body's checksum.

    Spark stops parsing after the first JSON value, so the envelope is needed to detect trailing
    text. A body cannot spoof the end of the envelope because it cannot contain its own checksum.
    """
    envelope = F.concat(F.lit("["), "body", F.lit(',{"seal":"'), "_seal", F.lit('"}]'))
    return F.from_json(envelope, ArrayType(element_type), STRICT_JSON)


def _parse_bindings_leniently() -> Column:
    """Parse a well-formed body's bindings, nulling only values that do not match the schema."""

    def parse_term(_: Column, text: Column) -> Column:
        return F.when(text.startswith("{"), F.from_json(text, TERM))

    def parse_binding(text: Column) -> Column:
        return F.transform_values(F.from_json(text, MapType(TEXT, TEXT)), parse_term)

    return F.transform(
        F.from_json("body", _response_schema(TEXT))["results"]["bindings"],
        parse_binding,
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``bindings``, or a rejection ``reason`` if it is invalid.

    A single schema mismatch makes the typed parse return null. Only those documents fall back to
    lenient parsing.
    """
    is_envelope_valid = (F.array_size("_typed") == 2) & (
        F.get("_typed", 1)["seal"] == F.col("_seal")
    )
    typed_bindings = F.when(
        is_envelope_valid, F.get("_typed", 0)["results"]["bindings"]
    )
    is_valid_json = (F.array_size("_plain") == 2) & F.get("_plain", 1).contains(
        F.col("_seal")
    )
    reason = (
        F.when(F.col("bindings").isNotNull(), F.lit(None))
        .when(F.col("body").isNull(), NO_BODY)
        .when(is_valid_json, NO_BINDINGS)
        .otherwise(NOT_JSON)
    )
    passthrough_cols = [name for name in responses.columns if name != "body"]
    # Single-element generators stop Spark from re-parsing the JSON for every field and filter.
    return (
        responses.withColumn("_seal", F.md5("body"))
        .withColumn(
            "_typed",
            F.explode(F.array(_parse_with_envelope(_response_schema(BINDING)))),
        )
        .withColumn(
            "_plain",
            F.explode(
                F.array(F.when(typed_bindings.isNull(), _parse_with_envelope(TEXT)))
            ),
        )
        .withColumn(
            "bindings",
            F.coalesce(
                typed_bindings, F.when(is_valid_json, _parse_bindings_leniently())
            ),
        )
        .select(
            *passthrough_cols,
            F.inline(F.array(record(reason=reason, bindings="bindings"))),
        )
    )


def load_bindings(responses: DataFrame) -> DataFrame:
    """Return one row per ``binding`` (a variable-to-term map) with its 1-based ``position``.

    A response without bindings yields one row with a null position, plus a ``reason`` if it is
    invalid. Use ``filter_valid_bindings`` and ``rejected`` to separate bindings from errors.
    """
    parsed = parse_responses(responses)
    return (
        parsed.select("*", F.posexplode_outer("bindings").alias("position", "binding"))
        .withColumn("position", F.col("position") + 1)
        .drop("bindings")
    )


def filter_valid_bindings(df: DataFrame) -> DataFrame:
    """Keep only binding rows, dropping the placeholders for empty and invalid responses."""
    return df.filter(F.col("position").isNotNull()).drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and rejection ``reason`` of each invalid response."""
    return df.filter(F.col("reason").isNotNull()).select("doc_id", "reason")


def bindings_to_columns(bindings: DataFrame, schema: StructType) -> DataFrame:
    """Flatten ``binding`` into one column per variable in ``schema``.

    Unbound and malformed values become null. Supported types are string, bigint, double, date and
    array of strings.
    """
    columns = (
        terms.term_as(F.col("binding")[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return bindings.select("*", *columns).drop("binding")


def _typed_terms(responses: DataFrame) -> DataFrame:
    """Return one row per bound ``variable``, with its raw ``term`` and decoded ``typed`` struct."""
    return (
        filter_valid_bindings(load_bindings(responses))
        .select(
            "doc_id",
            "request",
            "position",
            F.explode("binding").alias("variable", "term"),
        )
        .filter(F.col("term").isNotNull())
        .withColumn("typed", terms.typed_term(F.col("term")))
    )


def decode_terms(responses: DataFrame) -> DataFrame:
    """Return one row per bound variable, with its value in the column matching its datatype."""
    return _typed_terms(responses).select("doc_id", "position", "variable", "typed.*")


def malformed_terms(responses: DataFrame) -> DataFrame:
    """Return each ``value`` that decodes to null, with its occurrence count and first document."""
    is_malformed = reduce(
        and_, (F.col("typed")[name].isNull() for name in terms.VALUE_FIELDS)
    )
    return (
        _typed_terms(responses)
        .filter(is_malformed)
        .groupBy("request", "variable", "term.datatype", "term.value")
        .agg(F.count("*").alias("occurrences"), F.min("doc_id").alias("first_doc_id"))
    )


def letter_rows(responses: DataFrame) -> DataFrame:
    """Apply ``load_bindings`` to the letter responses and extract the edge columns as strings."""
    bindings = load_bindings(responses.filter(F.col("request") == LETTERS_REQUEST))
    columns = (terms.term_as_string(F.col("binding")[c]).alias(c) for c in EDGE_COLUMNS)
    return bindings.select("doc_id", "reason", "position", *columns)


def actor_rows(responses: DataFrame) -> DataFrame:
    """Apply ``load_bindings`` to biography and attribute responses and extract the node columns."""
    actor_responses = responses.filter(
        F.col("request").isin(BIOGRAPHY_REQUEST, ATTRIBUTES_REQUEST)
    )
    return bindings_to_columns(
        load_bindings(actor_responses.select("doc_id", "request", "body")), NODES
    )


def join_actor_rows(df: DataFrame) -> DataFrame:
    """Build the node table from ``actor_rows`` by joining biographies to attributes on person."""

    def select_request_rows(request: str, columns: tuple[str, ...]) -> DataFrame:
        return df.filter(F.col("request") == request).select(*columns).distinct()

    biographies = select_request_rows(BIOGRAPHY_REQUEST, BIOGRAPHY_COLUMNS)
    return biographies.join(
        select_request_rows(ATTRIBUTES_REQUEST, ATTRIBUTE_COLUMNS), "person"
    )
