"""The extraction jobs in DuckDB SQL."""

from letterweave.plans.inputs_sql import (
    ENGLISH_LABELS,
    chain,
    dated,
    integer,
    normalize_edges_sql,
    collect_objects,
    select_by_class,
    select_by_predicate,
)
from letterweave.plans.statements_sql import PROXIES

_LABELS = select_by_predicate("skos:prefLabel")
_ARCHIVE_NAMES = chain(select_by_predicate("dct:source"), ENGLISH_LABELS)


def _letters(archives_sql: str) -> str:
    return f"""
    SELECT DISTINCT letter.s AS evt, sent.o AS date, name.o AS datasource, kept.o AS fonds,
        estimate.o AS year, author.o AS source, recipient.o AS target, origin.o AS sending_place,
        destination.o AS target_place, written.o AS language
    FROM {select_by_class(":Letter")} letter
    JOIN {select_by_predicate("dct:source")} archive USING (s)
    LEFT JOIN {chain(select_by_predicate(":metadata"), select_by_predicate(":sending_date"))} sent USING (s)
    LEFT JOIN {select_by_predicate(":fonds")} kept USING (s)
    LEFT JOIN {select_by_predicate(":estimated_year")} estimate USING (s)
    LEFT JOIN {chain(select_by_predicate(":was_authored_by"), select_by_predicate(":proxy_for"))} author USING (s)
    LEFT JOIN {chain(select_by_predicate(":was_addressed_to"), select_by_predicate(":proxy_for"))} recipient USING (s)
    LEFT JOIN {collect_objects(chain(select_by_predicate(":was_sent_from"), _LABELS))} origin USING (s)
    LEFT JOIN {collect_objects(chain(select_by_predicate(":was_sent_to"), _LABELS))} destination USING (s)
    LEFT JOIN {collect_objects(select_by_predicate("dct:language"))} written USING (s)
    JOIN {ENGLISH_LABELS} name ON name.s = archive.o
    WHERE archive.o IN ({archives_sql})
    """


def _min_proxy_value(relation: str, value_expr: str = "o") -> str:
    return (
        f"(SELECT s, min({value_expr}) AS o FROM {chain(PROXIES, relation)} GROUP BY s)"
    )


def _min_proxy_year(event: str, bound: str) -> str:
    year_expr = "TRY_CAST(regexp_extract(o, '^[0-9]{4}') AS BIGINT)"
    return _min_proxy_value(
        chain(select_by_predicate(event), select_by_predicate(bound)), year_expr
    )


LIST_DATASOURCES = f"""
SELECT s AS datasource, o AS label
FROM {ENGLISH_LABELS}
WHERE s IN (SELECT o FROM {select_by_class(":MetadataRecord")} JOIN {select_by_predicate("dct:source")} USING (s))
"""

LETTERS_PER_SOURCE = f"""
SELECT replace(o, ' (Word files)', '') AS datasource, count(DISTINCT s) AS letters
FROM {select_by_class(":Letter")} JOIN {_ARCHIVE_NAMES} USING (s)
GROUP BY ALL
"""

ACTORS_PER_SOURCE = f"""
SELECT replace(o, ' (Word files)', '') AS datasource, count(DISTINCT s) AS actors
FROM {select_by_class(":ProvidedActor")} JOIN {chain(PROXIES, _ARCHIVE_NAMES)} USING (s)
GROUP BY ALL
"""

SOURCE_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY letters DESC, datasource)::INT AS position
FROM ({LETTERS_PER_SOURCE}) JOIN ({ACTORS_PER_SOURCE}) USING (datasource)
"""

LETTERS_OF_SOURCE = _letters("'http://kg.example/sources/s01'")

ALL_LETTERS = _letters(f"SELECT datasource FROM ({LIST_DATASOURCES})")

ACTOR_BIOGRAPHIES = f"""
SELECT s AS person, name.o AS label, kind.o AS type, birth.o AS birthyear, death.o AS deathyear,
    cradle.o AS birthplace, grave.o AS deathplace, jobs.o AS occupations
FROM {select_by_class(":ProvidedActor")}
SEMI JOIN {PROXIES} USING (s)
LEFT JOIN {_min_proxy_value(_LABELS)} name USING (s)
LEFT JOIN {_min_proxy_value(chain(select_by_predicate("rdf:type"), _LABELS))} kind USING (s)
LEFT JOIN {_min_proxy_year(":birthDate", "crm:P82a_begin_of_the_begin")} birth USING (s)
LEFT JOIN {_min_proxy_year(":deathDate", "crm:P82b_end_of_the_end")} death USING (s)
LEFT JOIN {_min_proxy_value(chain(select_by_predicate(":was_born_in_location"), _LABELS))} cradle USING (s)
LEFT JOIN {_min_proxy_value(chain(select_by_predicate(":died_at_location"), _LABELS))} grave USING (s)
LEFT JOIN {collect_objects(chain(PROXIES, chain(select_by_predicate("bioc:has_occupation"), ENGLISH_LABELS)))} jobs
    USING (s)
"""

ACTOR_ATTRIBUTES = f"""
SELECT DISTINCT s AS person, {integer("sent.o")} AS out_degree, {integer("got.o")} AS in_degree,
    {integer("partners.o")} AS num_correspondences, active.o AS floruit, genders.o AS gender,
    archives.o AS sources, outside.o AS links
FROM {select_by_class(":ProvidedActor")}
JOIN {collect_objects(chain(PROXIES, _ARCHIVE_NAMES))} archives USING (s)
LEFT JOIN {select_by_predicate(":out_degree")} sent USING (s)
LEFT JOIN {select_by_predicate(":in_degree")} got USING (s)
LEFT JOIN {select_by_predicate(":num_correspondences")} partners USING (s)
LEFT JOIN {select_by_predicate(":floruit")} active USING (s)
LEFT JOIN {collect_objects(select_by_predicate("owl:sameAs"))} outside USING (s)
LEFT JOIN (
    SELECT s, min(o) AS o FROM {chain(select_by_predicate("bioc:has_gender"), ENGLISH_LABELS)} GROUP BY s
) genders USING (s)
"""

ALL_ACTORS = (
    f"SELECT * FROM ({ACTOR_BIOGRAPHIES}) JOIN ({ACTOR_ATTRIBUTES}) USING (person)"
)

GRAPH_TO_SOURCE_SUMMARY = f"""
WITH extracted AS MATERIALIZED ({ALL_LETTERS}), people AS MATERIALIZED ({ALL_ACTORS})
SELECT datasource, short_label AS short_sources, edge_rows, letters, day_dated_rows,
    (SELECT count(*) FROM people WHERE list_contains(string_split(sources, ';'), datasource))
        AS actors
FROM (
    SELECT datasource, count(*) AS edge_rows, count(DISTINCT evt) AS letters,
        count(*) FILTER (date_type = 'YYYY.MM.DD') AS day_dated_rows
    FROM {dated(normalize_edges_sql("extracted"))}
    GROUP BY datasource)
LEFT JOIN source_labels USING (datasource)
"""
