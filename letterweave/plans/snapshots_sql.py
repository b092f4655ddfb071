"""DuckDB SQL implementations of the snapshot jobs."""

from letterweave.plans.inputs_sql import CURRENT_VERSIONS

READ_SNAPSHOT = "SELECT * FROM letter_edges"

WRITE_SNAPSHOT = READ_SNAPSHOT

CAST_ALL_TO_STRING = "SELECT COLUMNS(*)::VARCHAR FROM actor_nodes"

UNION_EXTRACTS = """
SELECT * FROM letter_edges
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at) REPLACE (feed_id::VARCHAR AS feed_id) FROM letter_feed
"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM letter_edges"

UPSERT_LETTER_FEED = f"""
SELECT * FROM {CURRENT_VERSIONS}
UNION ALL BY NAME
SELECT * FROM letter_edges ANTI JOIN letter_feed USING (evt)
"""

REFRESH_CHANGE_REPORT = f"""
WITH after AS (SELECT * EXCLUDE (fetched_at) FROM {CURRENT_VERSIONS}),
before AS (SELECT * FROM letter_edges SEMI JOIN letter_feed USING (evt)),
cells_after AS (FROM after UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (evt))))),
cells_before AS (FROM before UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (evt))))),
changed_rows AS ((FROM after EXCEPT FROM before) UNION (FROM before EXCEPT FROM after)),
changed_cells AS (
    SELECT evt, list_sort(list(DISTINCT name)) AS names
    FROM (
        (FROM cells_after EXCEPT FROM cells_before)
        UNION (FROM cells_before EXCEPT FROM cells_after))
    GROUP BY evt)
SELECT evt,
    CASE
        WHEN evt NOT IN (SELECT evt FROM before) THEN 'new'
        WHEN evt IN (SELECT evt FROM changed_rows) THEN 'changed'
        ELSE 'unchanged'
    END AS status,
    if(evt IN (SELECT evt FROM before), coalesce(names, []), []) AS changed_columns,
    versions
FROM (SELECT evt, count(DISTINCT fetched_at) AS versions FROM letter_feed GROUP BY evt)
LEFT JOIN changed_cells USING (evt)
"""

LETTER_VERSION_HISTORY = """
WITH fetches AS (
    SELECT evt, fetched_at, list_sort(list(edge)) AS content
    FROM (
        SELECT evt, fetched_at, struct_pack(*COLUMNS(* EXCLUDE (fetched_at))) AS edge
        FROM (FROM letter_edges UNION BY NAME SELECT * EXCLUDE (feed_id) FROM letter_feed))
    GROUP BY evt, fetched_at),
changes AS (
    FROM fetches
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY evt ORDER BY fetched_at NULLS FIRST))
SELECT unnest(content, recursive := true), version, valid_from, valid_to
FROM (
    SELECT content, (row_number() OVER in_time)::INT AS version, fetched_at AS valid_from,
        lead(fetched_at) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY evt ORDER BY fetched_at NULLS FIRST))
"""
