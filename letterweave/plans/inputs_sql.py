"""Shared DuckDB subqueries and expressions used by the SQL implementations of the jobs."""

GRAPH = "(SELECT * FROM triples UNION SELECT * FROM vocab_triples)"

STATEMENTS = f"(SELECT DISTINCT s, p, o FROM {GRAPH})"

ENGLISH_LABELS = (
    f"(SELECT DISTINCT s, o FROM {GRAPH} WHERE p = 'skos:prefLabel' AND lang = 'en')"
)


def select_by_predicate(predicate: str) -> str:
    """Select the distinct subject-object pairs (``s``, ``o``) for a predicate."""
    return f"(SELECT DISTINCT s, o FROM {GRAPH} WHERE p = '{predicate}')"


def chain(left: str, right: str) -> str:
    """Join two relations on ``left.o = right.s`` and select distinct (``left.s``, ``right.o``)."""
    return f"(SELECT DISTINCT a.s, b.o FROM {left} a JOIN {right} b ON a.o = b.s)"


def select_by_class(entity_class: str) -> str:
    return (
        f"(SELECT s FROM {select_by_predicate('rdf:type')} WHERE o = '{entity_class}')"
    )


def collect_objects(relation: str) -> str:
    """Aggregate each subject's objects into a sorted, semicolon-delimited string."""
    return f"(SELECT s, string_agg(o, ';' ORDER BY o) AS o FROM {relation} GROUP BY s)"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def real_day(expr: str) -> str:
    return f"CASE WHEN left({expr}, 4) <> '0000' THEN TRY_CAST({expr} AS DATE) END"


def parse_day_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    date_expr = f"left({expr}, 10)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {real_day(date_expr)} END"


def repair_day_sql(expr: str) -> str:
    pattern = r"^\d{4}-\d\d-\d\d"
    date_expr = f"left({expr}, 8) || '28'"
    return (
        f"CASE WHEN regexp_matches({expr}, '{pattern}') THEN {real_day(date_expr)} END"
    )


def normalize_edges_sql(edges: str) -> str:
    """Merge archive aliases and replace missing-value sentinels with null."""
    return f"""(
        SELECT * REPLACE (
            replace(datasource, ' (Word files)', '') AS datasource,
            nullif(sending_place, '> Missing value') AS sending_place,
            nullif(target_place, '> Missing value') AS target_place,
            nullif(language, 'http://kg.example/schema/missing_value') AS language)
        FROM {edges})"""


def dated(edges: str) -> str:
    """Normalize the edges' ``date`` column and add ``date_type`` and ``raw_date``."""
    space = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"
    sep = r"[^\pL\pN_]"
    return rf"""(
        WITH texts AS (
            SELECT DISTINCT date AS raw,
                regexp_replace(date, '^{space}+|{space}+$', '', 'g') AS t,
                replace(t, ' 00:00:00', '') AS u
            FROM {edges} WHERE date IS NOT NULL),
        shapes AS (
            SELECT *,
                CASE
                    WHEN regexp_matches(t, '^\d{{4}}$|\[\d{{4}}\]$|^\d{{4}},{space}*s. ?a.')
                        THEN 'year'
                    WHEN regexp_matches(t, '^\d{{4}}{space}*{sep}{space}*\d{{4}}') THEN 'range'
                    WHEN regexp_matches(t, '^\d{{4}}{space}*{sep}{space}*\d\d(,{space}*s.a.)?$')
                        THEN 'short range'
                    WHEN regexp_matches(u, '^\d{{4}}{sep}\d\d?{sep}\d\d?$')
                        AND regexp_matches(u, '[-./\\]') THEN 'year first'
                    WHEN regexp_matches(u, '^\d\d?\.\d\d?\.\d{{4}}$') THEN 'day first'
                END AS shape,
                regexp_extract_all(if(shape LIKE '%first', u, t), '\d+') AS n,
                regexp_extract_all(u, '\D') AS marks,
                CASE
                    WHEN shape = 'year first' AND marks[1] = marks[2]
                        THEN n[1] || '-' || n[2] || '-' || n[3]
                    WHEN shape = 'day first' THEN n[3] || '-' || n[2] || '-' || n[1]
                END AS iso,
                {real_day("iso")} AS real_day
            FROM texts),
        typed AS (
            SELECT raw,
                CASE
                    WHEN real_day IS NOT NULL THEN 'YYYY.MM.DD'
                    WHEN shape LIKE '%range' THEN 'YYYY-YYYY'
                    WHEN shape IS NOT NULL THEN 'YYYY'
                    ELSE 'OTHER'
                END AS date_type,
                CASE
                    WHEN real_day IS NOT NULL THEN strftime(real_day, '%d-%m-%Y')
                    WHEN shape = 'year' THEN regexp_extract(t, '\d{{4}}')
                    WHEN shape = 'range' THEN n[1]::INT || '-' || left(n[2], 4)::INT
                    WHEN shape = 'short range' THEN n[1]::INT || '-' || (left(t, 2) || n[2])::INT
                    WHEN shape = 'year first' THEN left(u, 4)
                    ELSE u
                END AS rewritten
            FROM shapes)
        SELECT e.* REPLACE (rewritten AS date), date_type, e.date AS raw_date
        FROM {edges} e LEFT JOIN typed ON e.date = raw)"""


def unpivot_endpoints(edges: str) -> str:
    """Unpivot edges to one row per non-null endpoint, adding ``node``, ``type`` and ``other``."""
    return f"""(
        SELECT * FROM (
            SELECT source AS node, 'sender' AS type, target AS other, * FROM {edges}
            UNION ALL
            SELECT target, 'receiver', source, * FROM {edges})
        WHERE node IS NOT NULL)"""


LAYERED_EDGES = normalize_edges_sql("letter_edges")

DATED_EDGES = dated(LAYERED_EDGES)

LABELLED_EDGES = f"""(
    SELECT e.*, coalesce(short_label, datasource) AS short_sources
    FROM {LAYERED_EDGES} e LEFT JOIN source_labels USING (datasource))"""

EDGES_WITH_YEAR_RANGE = rf"""(
    SELECT * EXCLUDE (years), years[1]::INT AS first_year, years[-1]::INT AS last_year
    FROM (
        SELECT *,
            CASE
                WHEN date_type = 'YYYY.MM.DD' THEN [right(date, 4)]
                WHEN date_type = 'YYYY-YYYY' THEN string_split(date, '-')
                WHEN date_type = 'YYYY' AND regexp_full_match(date, '\d{{4}}') THEN [date]
            END AS years
        FROM {DATED_EDGES})
    WHERE years IS NOT NULL)"""

EDGE_ENDPOINTS = unpivot_endpoints(LAYERED_EDGES)

NEIGHBOURS = f"(SELECT DISTINCT node, other FROM {EDGE_ENDPOINTS} WHERE node <> other)"

CURRENT_VERSIONS = """(
    SELECT DISTINCT * EXCLUDE (feed_id, fetched_at), fetched_at
    FROM letter_feed
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY evt))"""

PARSED_RESPONSES = """(
    SELECT * EXCLUDE (found),
        CASE WHEN json_type(found) = 'ARRAY' THEN found::JSON[] END AS bindings
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body -> '$.results.bindings' END AS found
        FROM result_docs))"""
