"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from letterweave.plans.inputs_sql import (
    CURRENT_VERSIONS,
    DATED_EDGES,
    EDGE_ENDPOINTS,
    PARSED_RESPONSES,
    unpivot_endpoints,
    dated,
    normalize_edges_sql,
)

_FEED = normalize_edges_sql("(SELECT DISTINCT * FROM letter_feed)")
_FETCH_DAY = "make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day"

STREAM_RESULT_INGEST = f"""
SELECT {_FETCH_DAY}, request, count(*) AS documents,
    count(*) FILTER (bindings IS NULL) AS bad_documents,
    coalesce(sum(len(bindings)), 0)::BIGINT AS bindings
FROM {PARSED_RESPONSES} GROUP BY ALL
"""

STREAM_LATEST_LETTERS = f"SELECT * FROM {CURRENT_VERSIONS}"

STREAM_DAILY_COMPLETENESS = f"""
SELECT {_FETCH_DAY}, datasource, count(*) AS n_rows, count(date) / n_rows AS date_share,
    count(language) / n_rows AS language_share,
    count(sending_place) / n_rows AS sending_place_share,
    count(target_place) / n_rows AS target_place_share
FROM {_FEED} GROUP BY fetch_day, datasource
"""

STREAM_DUPLICATE_CANDIDATES = f"""
WITH fetched AS {dated(_FEED)}
SELECT DISTINCT date, source, target, least(a.evt, b.evt) AS evt_a, greatest(a.evt, b.evt) AS evt_b
FROM fetched a
JOIN (FROM fetched UNION ALL BY NAME FROM {DATED_EDGES}) b USING (date_type, date, source, target)
WHERE date_type = 'YYYY.MM.DD' AND a.datasource <> b.datasource AND a.evt <> b.evt
"""

STREAM_MULTI_LAYER_NODES = f"""
SELECT node, count(*) FILTER (isinf(seen)) AS layers_before, count(*) AS layers_after,
    list_sort(list(seen))[2] AS since
FROM (
    SELECT node, datasource, min(fetched_at) AS seen
    FROM (
        SELECT node, datasource, fetched_at FROM {unpivot_endpoints(_FEED)}
        UNION ALL SELECT node, datasource, '-infinity'::TIMESTAMPTZ FROM {EDGE_ENDPOINTS})
    GROUP BY ALL)
GROUP BY node HAVING layers_before < 2 AND layers_after >= 2
"""
