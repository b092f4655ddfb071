"""DuckDB SQL implementations of the knowledge graph query jobs."""

from letterweave.plans.inputs_sql import (
    ENGLISH_LABELS,
    chain,
    collect_objects,
    select_by_class,
    parse_day_sql,
    repair_day_sql,
    select_by_predicate,
)

PROXIES = f"(SELECT o AS s, s AS o FROM {select_by_predicate(':proxy_for')})"

ENTITIES_OF_TYPE = f"SELECT s AS entity FROM {select_by_class(':Letter')}"

LABELS_IN_LANGUAGE = f"SELECT s AS entity, o AS label FROM {ENGLISH_LABELS}"

STRIP_SOURCE_SUFFIX = f"""
SELECT DISTINCT s AS archive, replace(o, ' (Word files)', '') AS datasource
FROM {ENGLISH_LABELS}
WHERE s IN (SELECT o FROM {select_by_predicate("dct:source")})
"""

JOIN_PROPERTY_PATH = f"""
SELECT letter.s AS evt, name.o AS occupation, count(*) AS walks
FROM {select_by_class(":Letter")} letter
JOIN {select_by_predicate(":was_authored_by")} author ON author.s = letter.s
JOIN {select_by_predicate(":proxy_for")} actor ON actor.s = author.o
JOIN {PROXIES} proxy ON proxy.s = actor.o
JOIN {select_by_predicate("bioc:has_occupation")} job ON job.s = proxy.o
JOIN {ENGLISH_LABELS} name ON name.s = job.o
GROUP BY ALL
"""

JOIN_INVERSE_PROPERTY_PATH = f"""
SELECT actor.s AS person, name.o AS datasource, count(*) AS walks
FROM {select_by_class(":ProvidedActor")} actor
JOIN {PROXIES} proxy ON proxy.s = actor.s
JOIN {select_by_predicate("dct:source")} archive ON archive.s = proxy.o
JOIN {ENGLISH_LABELS} name ON name.s = archive.o
GROUP BY ALL
"""

OPTIONAL_ATTRIBUTES = f"""
SELECT s AS person, genders.o AS gender, jobs.o AS occupation
FROM {select_by_class(":ProvidedActor")}
LEFT JOIN {chain(select_by_predicate("bioc:has_gender"), ENGLISH_LABELS)} genders USING (s)
LEFT JOIN {chain(PROXIES, chain(select_by_predicate("bioc:has_occupation"), ENGLISH_LABELS))} jobs USING (s)
"""

RESOLVE_PROXIES = f"""
SELECT s AS evt, author.o AS source, recipient.o AS target
FROM {select_by_class(":Letter")}
LEFT JOIN {chain(select_by_predicate(":was_authored_by"), select_by_predicate(":proxy_for"))} author USING (s)
LEFT JOIN {chain(select_by_predicate(":was_addressed_to"), select_by_predicate(":proxy_for"))} recipient USING (s)
"""

CONCAT_DISTINCT = f"SELECT s AS entity, o AS value FROM {collect_objects(select_by_predicate('dct:language'))}"

SELECT_MIN_VALUE = f"SELECT s AS entity, min(o) AS value FROM {select_by_predicate('skos:prefLabel')} GROUP BY s"

REPAIR_DATETIMES = f"""
SELECT s, p, o, coalesce(parsed, repaired) AS date_value,
    CASE
        WHEN parsed IS NOT NULL THEN 'parsed'
        WHEN repaired IS NOT NULL THEN 'repaired'
        ELSE 'failed'
    END AS status
FROM (
    SELECT DISTINCT s, p, o, {parse_day_sql("o")} AS parsed, {repair_day_sql("o")} AS repaired
    FROM triples WHERE datatype = 'xsd:dateTime')
"""
