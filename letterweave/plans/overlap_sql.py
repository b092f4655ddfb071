"""DuckDB SQL implementations of the overlap jobs."""

from letterweave.plans.inputs_sql import EDGE_ENDPOINTS, LABELLED_EDGES, LAYERED_EDGES

_MEMBERSHIPS = """(
    SELECT node, unnest(layers) AS layer, len(layers) = 1 AS alone
    FROM (
        SELECT row_number() OVER (ORDER BY sources) AS node,
            list_distinct(string_split(sources, ';')) AS layers
        FROM actor_nodes))"""

_WEIGHTED_PAIRS = f"""(
    SELECT [source, target] AS pair, short_sources AS layer, count(*) AS n,
        min(count(*)) OVER (PARTITION BY source, target) AS smallest
    FROM {LABELLED_EDGES} GROUP BY source, target, short_sources)"""

_KNOWN_PAIRS = f"""(
    SELECT DISTINCT source, target, datasource FROM {LAYERED_EDGES}
    WHERE source IS NOT NULL AND target IS NOT NULL)"""

_LAYERS = f"(SELECT DISTINCT datasource FROM {LAYERED_EDGES})"

LAYER_ORDER = f"""
SELECT layer, row_number() OVER (ORDER BY min(place))::INT AS position
FROM (
    SELECT short_sources AS layer,
        row_number() OVER (ORDER BY count(DISTINCT evt) DESC, datasource) AS place
    FROM {LABELLED_EDGES} GROUP BY datasource, short_sources)
GROUP BY layer
"""

SHARED_PAIRS = f"""
SELECT a.layer AS layer_a, b.layer AS layer_b, count(*) AS weight
FROM {_WEIGHTED_PAIRS} a JOIN {_WEIGHTED_PAIRS} b ON a.pair IS NOT DISTINCT FROM b.pair
WHERE a.layer <= b.layer GROUP BY ALL
"""

SHARED_LETTERS = f"""
SELECT a.layer AS layer_a, b.layer AS layer_b, sum(a.smallest)::BIGINT AS weight,
    sum(least(a.n, b.n))::BIGINT AS pairwise_weight
FROM {_WEIGHTED_PAIRS} a JOIN {_WEIGHTED_PAIRS} b ON a.pair IS NOT DISTINCT FROM b.pair
WHERE a.layer < b.layer GROUP BY ALL
UNION ALL
SELECT short_sources, short_sources, count(DISTINCT evt), count(DISTINCT evt)
FROM {LABELLED_EDGES} GROUP BY short_sources
"""

SHARED_LETTERS_TOTAL = f"""
SELECT coalesce(sum(weight), 0)::BIGINT AS weight,
    coalesce(sum(pairwise_weight), 0)::BIGINT AS pairwise_weight
FROM ({SHARED_LETTERS}) WHERE layer_a <> layer_b
"""


def _build_triangular_matrix(weights_sql: str) -> str:
    return f"""
    WITH ordered AS ({LAYER_ORDER})
    SELECT r.layer AS row_label, c.layer AS col_label, r.position AS row_position,
        c.position AS col_position, coalesce(weight, 0) AS weight
    FROM ordered r JOIN ordered c ON r.position >= c.position
    LEFT JOIN ({weights_sql})
        ON layer_a = least(r.layer, c.layer) AND layer_b = greatest(r.layer, c.layer)
    """


OVERLAP_MATRIX = _build_triangular_matrix(SHARED_PAIRS)

SHARED_LETTERS_MATRIX = _build_triangular_matrix(SHARED_LETTERS)

LAYER_SIZES = f"""
SELECT layer AS datasource, count(*) AS nodes, count(*) FILTER (alone) AS unique_nodes
FROM {_MEMBERSHIPS} GROUP BY layer
"""

EXCLUSIVE_NODES = f"""
SELECT datasource, coalesce(sizes.unique_nodes, 0) AS unique_nodes,
    coalesce(nodes, 0) AS number_of_nodes, sizes.unique_nodes / nodes AS prop
FROM {_LAYERS} LEFT JOIN ({LAYER_SIZES}) sizes USING (datasource)
"""

SHARED_NODES = f"""
SELECT a.layer AS layer_a, b.layer AS layer_b, count(*) AS weight
FROM {_MEMBERSHIPS} a JOIN {_MEMBERSHIPS} b USING (node)
WHERE a.layer < b.layer GROUP BY ALL
"""

LAYER_JACCARD = f"""
WITH sizes AS ({LAYER_SIZES})
SELECT layer_a, layer_b, weight, a.nodes AS nodes_a, b.nodes AS nodes_b,
    weight / (nodes_a + nodes_b - weight) AS similarity,
    (nodes_a + nodes_b - 2 * weight) / (nodes_a + nodes_b - weight) AS distance
FROM ({SHARED_NODES})
JOIN sizes a ON a.datasource = layer_a
JOIN sizes b ON b.datasource = layer_b
"""

LAYER_FLOW_MATRIX = f"""
WITH sizes AS (
    SELECT datasource AS layer, coalesce(short_label, datasource) AS short, nodes, unique_nodes,
        row_number() OVER (ORDER BY nodes DESC, datasource)::INT AS position
    FROM ({LAYER_SIZES}) LEFT JOIN source_labels USING (datasource))
SELECT a.layer AS layer_a, b.layer AS layer_b, a.short AS short_a, b.short AS short_b,
    a.position AS position_a, b.position AS position_b, a.nodes AS nodes_a,
    if(a.layer = b.layer, a.unique_nodes, coalesce(w.weight, 0)) AS weight
FROM sizes a JOIN sizes b ON true
LEFT JOIN ({SHARED_NODES}) w
    ON w.layer_a = least(a.layer, b.layer) AND w.layer_b = greatest(a.layer, b.layer)
"""

LAYER_CONTAINMENT = f"""
SELECT layer_a, layer_b, if(layer_a = layer_b, 0, weight) / nodes_a AS share
FROM ({LAYER_FLOW_MATRIX})
"""

SOURCE_REMOVAL_IMPACT = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source, target) = 1 AS lost FROM {_KNOWN_PAIRS}),
known AS (
    SELECT node, datasource, count(*) OVER (PARTITION BY node) = 1 AS lost
    FROM {EDGE_ENDPOINTS} GROUP BY node, datasource),
bereft AS (SELECT unnest([source, target]) AS node, datasource FROM held WHERE lost)
SELECT datasource,
    (SELECT count(*) FROM known WHERE datasource = l.datasource) AS actors,
    (SELECT count(*) FROM held WHERE datasource = l.datasource) AS pairs,
    (SELECT count(*) FROM known WHERE datasource = l.datasource AND lost) AS lost_actors,
    (SELECT count(*) FROM held WHERE datasource = l.datasource AND lost) AS lost_pairs,
    (SELECT count(*) FROM known SEMI JOIN bereft USING (node, datasource)
        WHERE datasource = l.datasource AND NOT lost) AS weakened_actors
FROM {_LAYERS} l
"""

RECIPROCITY_GAIN = f"""
WITH held AS (FROM {_KNOWN_PAIRS} WHERE source <> target),
replies AS (
    SELECT target AS source, source AS target, list(datasource) AS layers FROM held GROUP BY ALL)
SELECT datasource, count(*) AS pairs,
    count(*) FILTER (list_contains(layers, datasource)) AS answered_within,
    count(*) FILTER (NOT list_contains(layers, datasource)) AS answered_elsewhere,
    count(*) FILTER (layers IS NULL) AS unanswered, answered_elsewhere / pairs AS gain
FROM held LEFT JOIN replies USING (source, target) GROUP BY datasource
"""

GREEDY_SOURCE_ORDER = f"""
WITH RECURSIVE held AS (
    SELECT datasource, list(datasource) OVER (PARTITION BY source, target) AS holders
    FROM {_KNOWN_PAIRS}),
steps(chosen, new_pairs) AS (
    SELECT []::VARCHAR[], 0::BIGINT
    UNION ALL
    SELECT list_append(chosen, datasource), gain
    FROM (
        SELECT chosen, datasource, count(*) FILTER (NOT list_has_any(holders, chosen)) AS gain
        FROM steps JOIN {_LAYERS} ON NOT list_contains(chosen, datasource)
        LEFT JOIN held USING (datasource)
        GROUP BY chosen, datasource)
    QUALIFY row_number() OVER (ORDER BY gain DESC, datasource) = 1)
SELECT chosen[-1] AS datasource, len(chosen)::INT AS step, new_pairs,
    sum(new_pairs) OVER (ORDER BY len(chosen))::BIGINT AS covered_pairs,
    covered_pairs / nullif(sum(new_pairs) OVER (), 0) AS covered_share
FROM steps WHERE len(chosen) > 0
"""
