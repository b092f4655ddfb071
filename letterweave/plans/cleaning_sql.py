"""The cleaning jobs in DuckDB SQL."""

from letterweave.plans.inputs_sql import DATED_EDGES

_SPLIT = ", ".join(
    f"string_split({c}, ';') AS {c}" for c in ("occupations", "links", "sources")
)
_LENGTHS = ", ".join(
    f"len({c}) AS len_{c}" for c in ("occupations", "links", "sources")
)
_FILLED = ", ".join(
    f"coalesce({c}, 0) AS {c}"
    for c in ("out_degree", "in_degree", "num_correspondences")
)
_AUTHORITIES = ", ".join(
    f"nullif([x FOR x IN links IF contains(x, 'http://{name}.example')], []) AS {name}_link"
    for name in ("alumni", "biography", "wiki")
)

CLEAN_LETTER_EDGES = f"""
SELECT e.* EXCLUDE (date_type, raw_date), short_label AS short_sources, date_type
FROM {DATED_EDGES} e LEFT JOIN source_labels USING (datasource)
"""

CLEAN_ACTOR_NODES = f"""
SELECT *, {_LENGTHS}, in_degree + out_degree AS degree, {_AUTHORITIES}
FROM (SELECT * REPLACE ({_SPLIT}, {_FILLED}, nullif(gender, 'Unknown') AS gender) FROM actor_nodes)
"""

MERGE_SOURCE_ALIASES = """
SELECT * REPLACE (replace(datasource, ' (Word files)', '') AS datasource) FROM letter_edges
"""

SHORT_LABELS = """
SELECT e.*, short_label AS short_sources
FROM letter_edges e LEFT JOIN source_labels USING (datasource)
"""

NULL_SENTINELS = """
SELECT * REPLACE (
    nullif(sending_place, '> Missing value') AS sending_place,
    nullif(target_place, '> Missing value') AS target_place,
    nullif(language, 'http://kg.example/schema/missing_value') AS language)
FROM letter_edges
"""

CLASSIFY_DATES = f"""
SELECT evt, raw_date, coalesce(date_type, 'MISSING') AS date_type FROM {DATED_EDGES}
"""

NORMALIZE_DATES = f"""
SELECT raw_date, date_type, date, count(*) AS n_rows
FROM {DATED_EDGES} WHERE raw_date IS NOT NULL GROUP BY ALL
"""

SPLIT_MULTIVALUED = f"SELECT * REPLACE ({_SPLIT}) FROM actor_nodes"

LIST_LENGTHS = f"SELECT *, {_LENGTHS} FROM ({SPLIT_MULTIVALUED})"

AUTHORITY_LINKS = f"SELECT *, {_AUTHORITIES} FROM ({SPLIT_MULTIVALUED})"

FILL_ZERO_COUNTS = f"SELECT * REPLACE ({_FILLED}) FROM actor_nodes"

TOTAL_DEGREE = f"SELECT *, in_degree + out_degree AS degree FROM ({FILL_ZERO_COUNTS})"
