"""DuckDB SQL reference queries for the audit jobs."""

from letterweave.plans.extraction_sql import LIST_DATASOURCES
from letterweave.plans.inputs_sql import (
    DATED_EDGES,
    EDGE_ENDPOINTS,
    ENGLISH_LABELS,
    LAYERED_EDGES,
    EDGES_WITH_YEAR_RANGE,
    STATEMENTS,
    chain,
    select_by_class,
    select_by_predicate,
)
from letterweave.plans.statements_sql import PROXIES

GRAPH_INTEGRITY_AUDIT = f"""
WITH letters AS {select_by_class(":Letter")}, actors AS {select_by_class(":ProvidedActor")},
links AS {select_by_predicate(":proxy_for")}, held AS {select_by_predicate("dct:source")},
authors AS {select_by_predicate(":was_authored_by")}, recipients AS {select_by_predicate(":was_addressed_to")}
SELECT 'letter_not_extracted' AS issue, s AS entity FROM letters
    WHERE s NOT IN (SELECT s FROM held JOIN ({LIST_DATASOURCES}) ON o = datasource)
UNION SELECT 'no_author', s FROM letters ANTI JOIN authors USING (s)
UNION SELECT 'no_recipient', s FROM letters ANTI JOIN recipients USING (s)
UNION SELECT 'unresolved_proxy', o FROM (FROM authors UNION FROM recipients) JOIN letters USING (s)
    WHERE o NOT IN (SELECT s FROM links)
UNION SELECT 'ambiguous_proxy', s FROM links GROUP BY s HAVING count(*) > 1
UNION SELECT 'untyped_actor', o FROM links WHERE o NOT IN (FROM actors)
UNION SELECT 'actor_without_proxy', s FROM actors WHERE s NOT IN (SELECT o FROM links)
UNION SELECT 'actor_without_source', s FROM actors
    WHERE s IN (SELECT o FROM links)
        AND s NOT IN (SELECT s FROM {chain(PROXIES, chain("held", ENGLISH_LABELS))})
"""

PREDICATE_COVERAGE = f"""
SELECT entity_class, p AS predicate, entities, count(*) AS with_value,
    count(*) FILTER (n > 1) AS multi_valued, max(n) AS max_values, count(*) / entities AS share
FROM (
    SELECT s, o AS entity_class, count(*) OVER (PARTITION BY o) AS entities FROM {select_by_predicate("rdf:type")})
JOIN (SELECT s, p, count(*) AS n FROM {STATEMENTS} GROUP BY ALL) USING (s)
GROUP BY entity_class, p, entities
"""

CONFLICTING_ACTOR_FACTS = f"""
WITH offered AS (
    SELECT 'label' AS field, s, o FROM {select_by_predicate("skos:prefLabel")}
    UNION SELECT 'type', * FROM {select_by_predicate("rdf:type")}
    UNION SELECT 'birthplace', * FROM {select_by_predicate(":was_born_in_location")}
    UNION SELECT 'deathplace', * FROM {select_by_predicate(":died_at_location")}
    UNION SELECT 'birthyear', s, left(o, 4)
        FROM {chain(select_by_predicate(":birthDate"), select_by_predicate("crm:P82a_begin_of_the_begin"))}
        WHERE regexp_matches(o, '^[0-9]{{4}}')
    UNION SELECT 'deathyear', s, left(o, 4)
        FROM {chain(select_by_predicate(":deathDate"), select_by_predicate("crm:P82b_end_of_the_end"))}
        WHERE regexp_matches(o, '^[0-9]{{4}}'))
SELECT link.o AS person, field, list_sort(list(DISTINCT offered.o)) AS candidates,
    count(DISTINCT s) AS n_proxies
FROM offered JOIN {select_by_predicate(":proxy_for")} link USING (s)
WHERE link.o IN {select_by_class(":ProvidedActor")}
GROUP BY ALL HAVING len(candidates) > 1
"""

ACTOR_ENRICHMENT_BY_SOURCE = f"""
WITH links AS (FROM {select_by_predicate(":proxy_for")} WHERE o IN {select_by_class(":ProvidedActor")}),
stated AS (SELECT DISTINCT s, p FROM {STATEMENTS}),
cases AS (
    SELECT archive.o AS source_iri, s AS proxy, links.o AS person,
        unnest([':birthDate', ':deathDate', ':was_born_in_location', ':died_at_location',
            'bioc:has_occupation']) AS predicate
    FROM links JOIN {select_by_predicate("dct:source")} archive USING (s)),
checked AS (
    SELECT *, EXISTS (FROM stated WHERE s = proxy AND p = predicate) AS here,
        EXISTS (FROM stated JOIN links USING (s) WHERE o = person AND p = predicate) AS anywhere
    FROM cases)
SELECT source_iri, predicate, count(DISTINCT person) AS actors,
    count(DISTINCT person) FILTER (here) AS own,
    count(DISTINCT person) FILTER (anywhere) AS combined, (combined - own) / actors AS gain
FROM checked GROUP BY source_iri, predicate
"""

VALIDATE_SNAPSHOTS = f"""
WITH people AS (SELECT person FROM actor_nodes),
on_edges AS (
    SELECT count(*) AS checked,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM letter_edges)) AS repeated_edge,
        count(*) FILTER (source IS NULL OR target IS NULL) AS missing_endpoint,
        count(*) FILTER (source = target) AS self_loop,
        count(*) FILTER (source IS NOT NULL AND source NOT IN (FROM people)
            OR target IS NOT NULL AND target NOT IN (FROM people)) AS unknown_endpoint,
        count(*) FILTER (datasource NOT IN (SELECT datasource FROM source_labels)) AS unlisted_layer
    FROM {LAYERED_EDGES}),
on_nodes AS (
    SELECT count(*) AS checked, count(*) - count(DISTINCT person) AS repeated_person,
        count(*) FILTER (coalesce(sources, '') = '') AS no_sources,
        count(*) FILTER (person NOT IN (SELECT node FROM {EDGE_ENDPOINTS})) AS unused_person
    FROM actor_nodes)
SELECT rule, checked, violations
FROM (
    FROM on_edges UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    FROM on_nodes UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (checked)))))
"""

RECONCILE_NODES_WITH_EDGES = f"""
WITH declared AS (
    SELECT person, max(coalesce(out_degree, 0)) AS stored_out,
        max(coalesce(in_degree, 0)) AS stored_in,
        flatten(list(string_split(replace(sources, ' (Word files)', ''), ';'))) AS listed
    FROM actor_nodes GROUP BY person),
observed AS (
    SELECT node AS person, count(DISTINCT evt) FILTER (type = 'sender') AS sent,
        count(DISTINCT evt) FILTER (type = 'receiver') AS got, list(DISTINCT datasource) AS seen
    FROM {EDGE_ENDPOINTS} GROUP BY node)
SELECT person, stored_out IS NOT NULL AS in_nodes, stored_out, stored_in,
    coalesce(sent, 0) AS observed_out, coalesce(got, 0) AS observed_in,
    list_sort(list_distinct([x FOR x IN a IF NOT list_contains(b, x)])) AS declared_only,
    list_sort([x FOR x IN b IF NOT list_contains(a, x)]) AS observed_only
FROM (
    SELECT *, coalesce(listed, []) AS a, coalesce(seen, []) AS b
    FROM declared FULL JOIN observed USING (person))
"""

UNPARSED_DATE_PATTERNS = rf"""
SELECT datasource,
    regexp_replace(regexp_replace(date, '[0-9]', '9', 'g'), '\pL+', 'a', 'g') AS pattern,
    count(*) AS n_rows, count(DISTINCT date) AS n_values, min(date) AS example
FROM {DATED_EDGES} WHERE date_type = 'OTHER' GROUP BY ALL
"""

DATE_YEAR_CONFLICTS = f"""
WITH spans AS {EDGES_WITH_YEAR_RANGE},
lives AS (
    SELECT person AS source, min(birthyear) AS born, max(deathyear) AS died
    FROM actor_nodes GROUP BY person),
sound AS (FROM spans LEFT JOIN lives USING (source) WHERE first_year <= last_year)
SELECT evt, 'reversed_range' AS issue FROM spans WHERE first_year > last_year
UNION SELECT evt, 'year_outside' FROM sound
    WHERE regexp_full_match(year, '[0-9]{{4}}')
        AND TRY_CAST(year AS INT) NOT BETWEEN first_year AND last_year
UNION SELECT evt, 'before_birth' FROM sound WHERE last_year < born
UNION SELECT evt, 'after_death' FROM sound WHERE first_year > died
"""
