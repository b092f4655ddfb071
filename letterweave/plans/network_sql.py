"""DuckDB SQL implementations of the network jobs."""

from letterweave.plans.inputs_sql import (
    EDGE_ENDPOINTS,
    LAYERED_EDGES,
    unpivot_endpoints,
)

NODE_PROFILES = f"""(
    SELECT node, count(*) FILTER (type = 'sender') AS weighted_out,
        count(*) FILTER (type = 'receiver') AS weighted_in, count(*) AS weighted_degree,
        count(DISTINCT [type, other, datasource]) AS degree,
        list_sort(list(DISTINCT datasource)) AS layers, count(DISTINCT datasource) AS n_layers
    FROM {EDGE_ENDPOINTS} GROUP BY node)"""

MULTILAYER_EDGES = f"""
SELECT source, target, datasource, count(*) AS weight FROM {LAYERED_EDGES} GROUP BY ALL
"""

NODE_DEGREES = f"SELECT * EXCLUDE (layers, n_layers) FROM {NODE_PROFILES}"

DEGREE_DISTRIBUTION = f"""
SELECT degree, count(*) AS nodes, count(*) FILTER (n_layers > 1) AS multi_layer_nodes
FROM {NODE_PROFILES} GROUP BY degree
"""

HIGH_DEGREE_NODES = f"""
SELECT node, weighted_degree, row_number() OVER (ORDER BY weighted_degree DESC, node) AS position
FROM {NODE_PROFILES} WHERE weighted_degree >= 10
"""

MULTI_LAYER_NODES = f"""
SELECT node, layers, n_layers,
    CASE
        WHEN weighted_in = 0 THEN 'sender_only'
        WHEN weighted_out = 0 THEN 'receiver_only'
        ELSE 'both'
    END AS direction
FROM {NODE_PROFILES} WHERE n_layers > 1
"""

MULTI_LAYER_SUMMARY = f"""
SELECT count(*) AS nodes,
    count(*) FILTER (n_layers > 1) AS multi_layer,
    multi_layer / nullif(nodes, 0) AS multi_layer_share,
    count(*) FILTER (weighted_degree >= 10) AS high_degree,
    high_degree / nullif(nodes, 0) AS high_degree_share,
    count(*) FILTER (n_layers > 1 AND weighted_in = 0) AS senders_only,
    senders_only / nullif(multi_layer, 0) AS senders_only_share,
    count(*) FILTER (n_layers > 1 AND weighted_out = 0) AS receivers_only,
    receivers_only / nullif(multi_layer, 0) AS receivers_only_share,
    count(*) FILTER (n_layers > 1 AND weighted_degree >= 10) AS high_degree_multi,
    count(*) FILTER (n_layers > 1 AND weighted_degree < 10) AS low_degree_multi,
    low_degree_multi / nullif(multi_layer, 0) AS low_degree_multi_share
FROM {NODE_PROFILES}
"""

MULTI_LAYER_SHARE = (
    f"SELECT nodes, multi_layer, multi_layer_share FROM ({MULTI_LAYER_SUMMARY})"
)

ONE_WAY_NODES = f"""
SELECT senders_only, senders_only_share, receivers_only, receivers_only_share
FROM ({MULTI_LAYER_SUMMARY})
"""

MULTI_LAYER_DEGREE_SPLIT = f"""
SELECT high_degree_multi, low_degree_multi, low_degree_multi_share FROM ({MULTI_LAYER_SUMMARY})
"""

EDGES_OF_NODES = f"""
SELECT list_name, type, evt, source, target, datasource, date
FROM {unpivot_endpoints("letter_edges")} JOIN (SELECT DISTINCT * FROM actor_lists) ON node = person
"""
