"""The growth jobs in DuckDB SQL."""

from letterweave.plans.inputs_sql import EDGE_ENDPOINTS
from letterweave.plans.network_sql import NODE_PROFILES

_RANKED_LAYERS = f"""(
    SELECT node, type, datasource, count(DISTINCT [other]) AS neighbours,
        row_number() OVER (PARTITION BY node, type ORDER BY neighbours DESC, datasource)
            AS source_rank,
        max(neighbours) OVER (PARTITION BY node, type) AS largest,
        count(*) OVER (PARTITION BY node, type) AS n_layers
    FROM {EDGE_ENDPOINTS} GROUP BY node, type, datasource)"""

_GROWTH = f"""(
    SELECT node AS actor, type, n_layers AS source_rank,
        count(DISTINCT [other]) AS num_correspondences, num_correspondences / largest AS prop
    FROM {EDGE_ENDPOINTS} JOIN (FROM {_RANKED_LAYERS} WHERE source_rank = 1) USING (node, type)
    GROUP BY node, type, n_layers, largest)"""

_CUMULATIVE = f"""(
    WITH ranked AS {_RANKED_LAYERS}
    SELECT node AS actor, type, latest.source_rank, latest.datasource,
        count(DISTINCT [other]) AS num_correspondences, num_correspondences / latest.largest AS prop
    FROM (SELECT DISTINCT node, type, datasource, other FROM {EDGE_ENDPOINTS})
    JOIN ranked earlier USING (node, type, datasource)
    JOIN ranked latest USING (node, type)
    WHERE earlier.source_rank <= latest.source_rank
    GROUP BY node, type, latest.source_rank, latest.datasource, latest.largest)"""

_MULTI_LAYER = f"(SELECT node FROM {NODE_PROFILES} WHERE n_layers > 1)"

PRIMARY_LAYER = f"""
SELECT node AS actor, type, datasource, neighbours, n_layers
FROM {_RANKED_LAYERS} WHERE source_rank = 1
"""

GROWTH_OUT = f"SELECT * FROM {_GROWTH} WHERE type = 'sender'"

GROWTH_IN = f"SELECT * FROM {_GROWTH} WHERE type = 'receiver'"

GROWTH_BOTH_ROLES = f"SELECT * FROM {_GROWTH} WHERE actor IN {_MULTI_LAYER}"

CUMULATIVE_GROWTH_OUT = f"SELECT * FROM {_CUMULATIVE} WHERE type = 'sender'"

CUMULATIVE_GROWTH_IN = f"SELECT * FROM {_CUMULATIVE} WHERE type = 'receiver'"

CUMULATIVE_GROWTH = f"SELECT * FROM {_CUMULATIVE} WHERE actor IN {_MULTI_LAYER}"

ACTORS_BY_LAYER_COUNT = f"""
SELECT source_rank, type, count(*) AS actors FROM ({GROWTH_BOTH_ROLES}) GROUP BY ALL
"""

GROWTH_QUANTILES = f"""
SELECT source_rank, type, count(*) AS actors, quantile_cont(prop, 0.25) AS p25,
    quantile_cont(prop, 0.5) AS median, quantile_cont(prop, 0.75) AS p75
FROM {_GROWTH}
WHERE source_rank > 1 AND actor IN (SELECT node FROM {NODE_PROFILES} WHERE weighted_degree >= 10)
GROUP BY ALL
"""
