"""DuckDB SQL equivalents of the reports on user-defined actor lists and layers."""

from letterweave.plans.inputs_sql import DATED_EDGES, EDGE_ENDPOINTS, unpivot_endpoints

ACTOR_LIST_REPORT = f"""
WITH ends AS MATERIALIZED (SELECT node AS person, * FROM {EDGE_ENDPOINTS}),
degrees AS (
    SELECT person, count(DISTINCT [type, other, datasource]) AS degree FROM ends GROUP BY person),
circles AS (
    SELECT person, type, count(*) AS n, count(DISTINCT datasource) AS layers,
        count(DISTINCT [other]) AS reached
    FROM ends GROUP BY person, type),
largest AS (
    SELECT person, type, datasource, count(DISTINCT [other]) AS held
    FROM ends GROUP BY person, type, datasource
    QUALIFY row_number() OVER (PARTITION BY person, type ORDER BY held DESC, datasource) = 1)
SELECT list_name, person, type, coalesce(degree, 0) AS degree, coalesce(n, 0) AS n_rows,
    coalesce(layers, 0) AS source_rank, coalesce(reached, 0) AS num_correspondences,
    datasource AS primary_layer, reached / held AS prop
FROM (SELECT DISTINCT *, unnest(['sender', 'receiver']) AS type FROM actor_lists)
LEFT JOIN degrees USING (person)
LEFT JOIN circles USING (person, type)
LEFT JOIN largest USING (person, type)
"""


def _layer_overlap_sql(
    key: str, relation: str, total_alias: str, shared_alias: str
) -> str:
    return f"""(
        SELECT scope, count(*) AS {total_alias}, count(*) FILTER (holders > 1) AS {shared_alias}
        FROM (
            SELECT scope, count(*) OVER (PARTITION BY key) AS holders
            FROM (SELECT DISTINCT scope, {key} AS key FROM {relation}))
        GROUP BY scope)"""


CUSTOM_LAYER_REPORT = f"""
WITH edges AS MATERIALIZED (SELECT coalesce('=' || fonds, '') AS scope, * FROM {DATED_EDGES}),
days AS (FROM edges WHERE date_type = 'YYYY.MM.DD'),
links AS (SELECT DISTINCT scope, source, target FROM edges),
linked AS (
    SELECT a.scope, count(DISTINCT b.scope) - 1 AS others
    FROM links a JOIN links b USING (source, target) GROUP BY a.scope)
SELECT layer, n_rows, year_share, target_share, day_share, coalesce(actors, 0) AS actors,
    coalesce(spanning, 0) AS multi_layer_actors, pairs, shared_pairs,
    coalesce(others, 0) AS linked_layers, coalesce(repeated, 0) AS duplicate_groups
FROM (
    SELECT scope, fonds AS layer, count(*) AS n_rows, count(year) / count(*) AS year_share,
        count(target) / count(*) AS target_share,
        count(*) FILTER (date_type = 'YYYY.MM.DD') / nullif(count(date), 0) AS day_share
    FROM edges GROUP BY scope, fonds)
LEFT JOIN {_layer_overlap_sql("node", unpivot_endpoints("edges"), "actors", "spanning")} USING (scope)
LEFT JOIN {_layer_overlap_sql("[source, target]", "edges", "pairs", "shared_pairs")} USING (scope)
LEFT JOIN {_layer_overlap_sql("[date, source, target]", "days", "dated", "repeated")} USING (scope)
LEFT JOIN linked USING (scope)
"""
