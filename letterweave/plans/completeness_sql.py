"""The completeness jobs in DuckDB SQL."""

from letterweave.plans.cleaning_sql import CLEAN_ACTOR_NODES
from letterweave.plans.duplicates_sql import DUPLICATE_PAIR_TOTAL
from letterweave.plans.inputs_sql import (
    LABELLED_EDGES,
    LAYERED_EDGES,
    EDGES_WITH_YEAR_RANGE,
    dated,
)
from letterweave.plans.network_sql import MULTI_LAYER_SUMMARY
from letterweave.plans.overlap_sql import SHARED_LETTERS_TOTAL

SOURCE_SUMMARY = f"""
SELECT datasource, short_label AS short_sources, letters,
    (SELECT count(*) FROM actor_nodes WHERE list_contains(string_split(sources, ';'), datasource))
        AS actors,
    row_number() OVER (ORDER BY letters DESC, datasource)::INT AS position
FROM (SELECT datasource, count(DISTINCT evt) AS letters FROM {LAYERED_EDGES} GROUP BY ALL)
LEFT JOIN source_labels USING (datasource)
"""

EDGE_COMPLETENESS = f"""
SELECT short_sources, count(*) AS n_rows, count(date) / n_rows AS date_share,
    count(language) / n_rows AS language_share,
    count(sending_place) / n_rows AS sending_place_share,
    count(target_place) / n_rows AS target_place_share,
    row_number() OVER (ORDER BY n_rows DESC, short_sources)::INT AS position
FROM {LABELLED_EDGES} GROUP BY short_sources
"""

COMPLETENESS_BY_FONDS = f"""
SELECT CASE grouping(datasource, fonds) WHEN 0 THEN 'fonds' WHEN 1 THEN 'layer' ELSE 'all' END
        AS level,
    datasource, fonds, count(*) AS n_rows, count(source || target) AS with_endpoints,
    count(date) AS with_date, count(language) AS with_language,
    count(sending_place) AS with_sending_place, count(target_place) AS with_target_place
FROM {LAYERED_EDGES} GROUP BY ROLLUP (datasource, fonds)
"""

DATE_PRECISION_PROFILE = f"""
SELECT short_sources, coalesce(date_type, 'MISSING') AS date_type, count(*) AS n_rows,
    nullif(count(date), 0) / sum(count(date)) OVER (PARTITION BY short_sources) AS share,
    count(*) / sum(count(*)) OVER (PARTITION BY short_sources) AS share_of_all
FROM {dated(LABELLED_EDGES)} GROUP BY short_sources, date_type
"""

TEMPORAL_COVERAGE = f"""
SELECT datasource, year::INT AS year, count(*) FILTER (width = 1) AS certainly,
    count(*) AS possibly, fsum(1 / width) AS expected
FROM (
    SELECT datasource, last_year - first_year + 1 AS width,
        unnest(generate_series(first_year, last_year)) AS year
    FROM {EDGES_WITH_YEAR_RANGE})
GROUP BY ALL
"""

NODE_COMPLETENESS_BY_DEGREE = f"""
SELECT min_degree, field, n_nodes, present / nullif(n_nodes, 0) AS share
FROM (
    SELECT min_degree, count(person) AS n_nodes,
        count(COLUMNS(['birthyear', 'birthplace', 'deathplace', 'occupations', 'gender', 'links',
            'alumni_link', 'biography_link', 'wiki_link']))
    FROM (SELECT unnest([0, 1, 5, 10, 50, 100, 250, 500, 1000]) AS min_degree)
    LEFT JOIN ({CLEAN_ACTOR_NODES}) ON min_degree = 0 OR type = 'Person' AND degree >= min_degree
    GROUP BY min_degree)
UNPIVOT (present FOR field IN (COLUMNS(* EXCLUDE (min_degree, n_nodes))))
"""

DEGREE_BY_LAYER_COUNT = f"""
SELECT len_sources, count(*) AS num_people, avg(in_degree) AS mean_in_degree,
    avg(out_degree) AS mean_out_degree, avg(degree) AS mean_degree
FROM ({CLEAN_ACTOR_NODES}) WHERE sources IS NOT NULL GROUP BY ALL
"""

QUALITY_REPORT = f"""
WITH pairs AS ({DUPLICATE_PAIR_TOTAL})
SELECT (SELECT count(*) FROM letter_edges) AS edge_rows,
    (SELECT count(*) FROM actor_nodes) AS node_rows,
    (SELECT count(DISTINCT evt) FROM letter_edges) AS letters,
    (SELECT count(DISTINCT datasource) FROM {LAYERED_EDGES}) AS layers,
    coalesce((SELECT total FROM pairs WHERE date_type = 'YYYY.MM.DD'), 0) AS day_duplicate_pairs,
    coalesce((SELECT total FROM pairs WHERE date_type = 'YYYY'), 0) AS year_duplicate_pairs,
    (SELECT weight FROM ({SHARED_LETTERS_TOTAL})) AS shared_letters,
    nodes AS actors, multi_layer AS multi_layer_actors, high_degree AS high_degree_actors
FROM ({MULTI_LAYER_SUMMARY})
"""
