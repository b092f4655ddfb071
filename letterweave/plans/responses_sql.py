"""DuckDB SQL implementations of the response jobs."""

from letterweave.plans.inputs_sql import (
    PARSED_RESPONSES,
    dated,
    integer,
    normalize_edges_sql,
    parse_day_sql,
    real_day,
    repair_day_sql,
)

_BINDINGS = f"""(
    SELECT doc_id, request, generate_subscripts(bindings, 1)::INT AS position,
        unnest(bindings) AS binding
    FROM {PARSED_RESPONSES})"""


def _binding_value(variable: str) -> str:
    return f"(binding ->> '$.{variable}.value')"


def _text(variable: str) -> str:
    is_untyped = f"(binding ->> '$.{variable}.datatype') IS NULL"
    return f"if({is_untyped}, replace({_binding_value(variable)}, chr(1), '?'), {_binding_value(variable)})"


def _text_columns(*variables: str) -> str:
    return ", ".join(f"{_text(name)} AS {name}" for name in variables)


def _integer_columns(*variables: str) -> str:
    return ", ".join(f"{integer(_binding_value(name))} AS {name}" for name in variables)


def _string_columns(*variables: str) -> str:
    return ", ".join(
        f"""if((binding ->> '$.{name}.datatype') = 'xsd:integer',
            ({integer(_binding_value(name))})::VARCHAR, {_text(name)}) AS {name}"""
        for name in variables
    )


def _parse_decimal(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _parse_date(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {real_day(expr)} END"


def _parse_datetime(expr: str) -> str:
    return f"coalesce({parse_day_sql(expr)}, {repair_day_sql(expr)})"


def _parse_date_or_datetime(expr: str) -> str:
    return f"if(length({expr}) = 10, {_parse_date(expr)}, {_parse_datetime(expr)})"


LOAD_BINDINGS = f"""
SELECT doc_id, position, {_text_columns("person")}, {_parse_date_or_datetime(_binding_value("born"))} AS born,
    {_parse_date_or_datetime(_binding_value("died"))} AS died, {_parse_decimal(_binding_value("latitude"))} AS latitude,
    string_split({_binding_value("roles")}, ';') AS roles
FROM {_BINDINGS} WHERE request = 'life_spans'
"""

_TYPED_TERMS = f"""
SELECT request, v AS value, doc_id, position, variable, datatype,
    CASE
        WHEN datatype IS NULL THEN replace(v, chr(1), '?')
        WHEN datatype NOT IN
            ('xsd:integer', 'xsd:decimal', 'xsd:date', 'xsd:dateTime', 'xsd:string') THEN v
    END AS text_value,
    CASE datatype WHEN 'xsd:integer' THEN {integer("v")} END AS int_value,
    CASE datatype WHEN 'xsd:decimal' THEN {_parse_decimal("v")} END AS float_value,
    CASE datatype
        WHEN 'xsd:date' THEN {_parse_date("v")}
        WHEN 'xsd:dateTime' THEN {_parse_datetime("v")}
    END AS date_value,
    CASE datatype WHEN 'xsd:string' THEN string_split(v, ';') END AS list_value
FROM (
    SELECT *, json_extract(binding, variable) AS term, term ->> 'value' AS v,
        term ->> 'datatype' AS datatype
    FROM (SELECT *, unnest(json_keys(binding)) AS variable FROM {_BINDINGS}))
WHERE json_type(term) = 'OBJECT'
"""

DECODE_TERMS = f"SELECT * EXCLUDE (request, value) FROM ({_TYPED_TERMS})"

MALFORMED_TERMS = f"""
SELECT request, variable, datatype, value, count(*) AS occurrences, min(doc_id) AS first_doc_id
FROM ({_TYPED_TERMS}) WHERE COLUMNS('_value$') IS NULL GROUP BY ALL
"""

LOAD_LETTER_RESULTS = f"""
SELECT doc_id, position,
    {_string_columns("evt", "date", "datasource", "fonds", "year", "source", "target")},
    {_string_columns("sending_place", "target_place", "language")}
FROM {_BINDINGS} WHERE request = 'letters'
"""

LOAD_ACTOR_RESULTS = f"""
SELECT *
FROM (
    SELECT DISTINCT {_text_columns("person", "label", "type")}, {_integer_columns("birthyear", "deathyear")},
        {_text_columns("birthplace", "deathplace", "occupations")}
    FROM {_BINDINGS} WHERE request = 'actor_info')
JOIN (
    SELECT DISTINCT {_text_columns("person")},
        {_integer_columns("out_degree", "in_degree", "num_correspondences")},
        {_text_columns("floruit", "gender", "sources", "links")}
    FROM {_BINDINGS} WHERE request = 'actor_attributes') USING (person)
"""

RESPONSES_TO_SOURCE_SUMMARY = f"""
WITH loaded AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (doc_id, position) FROM ({LOAD_LETTER_RESULTS})),
people AS MATERIALIZED ({LOAD_ACTOR_RESULTS})
SELECT datasource, short_label AS short_sources, edge_rows, letters, day_dated_rows, years,
    (SELECT count(*) FROM people WHERE list_contains(string_split(sources, ';'), datasource))
        AS actors
FROM (
    SELECT datasource, count(*) AS edge_rows, count(DISTINCT evt) AS letters,
        count(*) FILTER (date_type = 'YYYY.MM.DD') AS day_dated_rows, count(DISTINCT year) AS years
    FROM {dated(normalize_edges_sql("loaded"))}
    GROUP BY datasource)
LEFT JOIN source_labels USING (datasource)
"""
