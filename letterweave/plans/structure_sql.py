"""DuckDB SQL equivalents of the graph analysis jobs that have an exact result."""

from letterweave.plans.inputs_sql import EDGE_ENDPOINTS, NEIGHBOURS

# Per-layer arcs have scope [datasource]; all arcs are repeated with scope [] for the merged graph.
_SCOPED_ARCS = f"""(
    SELECT [datasource] AS scope, node, coalesce(other, node) AS other FROM {EDGE_ENDPOINTS}
    UNION SELECT [], node, coalesce(other, node) FROM {EDGE_ENDPOINTS})"""


def _components_sql(arcs: str) -> str:
    """Build SQL that labels each node with the smallest node ID reachable within its scope.

    ``arcs`` must be symmetric.
    """
    return f"""(
        WITH RECURSIVE arcs AS MATERIALIZED {arcs},
        reached(scope, node, origin) AS (
            SELECT scope, node, node FROM arcs GROUP BY scope, node HAVING node <= min(other)
            UNION
            SELECT scope, other, origin FROM reached JOIN arcs USING (scope, node)
            WHERE origin < other)
        SELECT scope, node, min(origin) AS component FROM reached GROUP BY ALL)"""


_AUTHORITY_ARCS = """(
    WITH held AS (SELECT person, unnest(string_split(links, ';')) AS link FROM actor_nodes)
    SELECT DISTINCT 0 AS scope, a.person AS node, b.person AS other
    FROM held a JOIN held b USING (link) WHERE link <> '' AND a.person <> b.person)"""

CONNECTED_COMPONENTS = f"""
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size
FROM {_components_sql(f"(FROM {_SCOPED_ARCS} WHERE scope = [])")}
"""

CONNECTIVITY_GAIN = f"""
WITH labelled AS MATERIALIZED {_components_sql(_SCOPED_ARCS)}
SELECT datasource, count(*) AS nodes, count(DISTINCT own) AS components, max(own_size) AS largest,
    count(DISTINCT merged) AS merged_components, max(merged_size) AS merged_largest
FROM (
    SELECT a.scope[1] AS datasource, a.component AS own, b.component AS merged,
        count(*) OVER (PARTITION BY a.scope, a.component) AS own_size,
        count(*) OVER (PARTITION BY a.scope, b.component) AS merged_size
    FROM labelled a JOIN labelled b USING (node) WHERE a.scope <> [] AND b.scope = [])
GROUP BY datasource
"""

SAME_AS_CLUSTERS = f"""
SELECT node AS person, component AS cluster_id,
    count(*) OVER (PARTITION BY component) AS cluster_size
FROM {_components_sql(_AUTHORITY_ARCS)}
"""

MERGE_SAME_ACTORS = f"""
WITH clusters AS MATERIALIZED ({SAME_AS_CLUSTERS})
SELECT e.* REPLACE (
    coalesce(a.cluster_id, source) AS source, coalesce(b.cluster_id, target) AS target)
FROM letter_edges e
LEFT JOIN clusters a ON a.person = source
LEFT JOIN clusters b ON b.person = target
"""

HOP_DISTANCES = f"""
WITH RECURSIVE arcs AS MATERIALIZED {_SCOPED_ARCS},
search(list_name, scope, node, hops) USING KEY (list_name, scope, node) AS (
    SELECT DISTINCT list_name, scope, node, 0 FROM actor_lists JOIN arcs ON person = node
    UNION ALL
    SELECT DISTINCT s.list_name, s.scope, other, s.hops + 1
    FROM search s JOIN arcs USING (scope, node)
    ANTI JOIN recurring.search seen
        ON (seen.list_name, seen.scope, seen.node) = (s.list_name, s.scope, other))
SELECT list_name, node, min(hops) FILTER (scope = []) AS hops,
    min(hops) FILTER (scope <> []) AS single_layer_hops
FROM search GROUP BY list_name, node
"""

SIMILAR_ACTOR_PAIRS = f"""
WITH arcs AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS n FROM {NEIGHBOURS} QUALIFY n >= 5)
SELECT a.node AS node_a, b.node AS node_b, count(*) AS shared,
    shared / (a.n + b.n - shared) AS similarity
FROM arcs a JOIN arcs b USING (other) WHERE a.node < b.node
GROUP BY a.node, b.node, a.n, b.n HAVING 5 * shared >= 3 * (a.n + b.n - shared)
"""


def _concat_distinct_sql(column: str) -> str:
    elements = (
        f"list_filter(flatten(list(string_split({column}, ';'))), lambda x: x <> '')"
    )
    return f"nullif(array_to_string(list_sort(list_distinct({elements})), ';'), '') AS {column}"


def _sum_sql(column: str) -> str:
    return f"TRY_CAST(sum({column}) FILTER (nth = 1) AS BIGINT) AS {column}"


MERGED_ACTOR_NODES = f"""
SELECT coalesce(cluster_id, member) AS person,
    min(COLUMNS(['label', 'type', 'birthyear', 'deathyear', 'birthplace', 'deathplace'])),
    {_concat_distinct_sql("occupations")}, {_sum_sql("out_degree")}, {_sum_sql("in_degree")},
    {_sum_sql("num_correspondences")}, min(floruit) AS floruit, min(gender) AS gender,
    {_concat_distinct_sql("sources")}, {_concat_distinct_sql("links")}, list_sort(list(DISTINCT member)) AS members
FROM (
    SELECT person AS member, row_number() OVER same AS nth, * EXCLUDE (person) REPLACE (
        max(out_degree) OVER same AS out_degree, max(in_degree) OVER same AS in_degree,
        max(num_correspondences) OVER same AS num_correspondences)
    FROM actor_nodes LEFT JOIN ({SAME_AS_CLUSTERS}) USING (person)
    WINDOW same AS (PARTITION BY person))
GROUP BY 1
"""

TRIANGLE_CLOSURE_GAIN = f"""
WITH arcs AS MATERIALIZED (
    SELECT node, other, list(DISTINCT datasource) AS layers
    FROM {EDGE_ENDPOINTS} WHERE node <> other GROUP BY node, other),
corners AS (
    SELECT x.node, count(*) AS closed,
        count(*) FILTER (NOT list_has_any(list_intersect(x.layers, y.layers), z.layers)) AS merged
    FROM arcs x JOIN arcs y ON x.node = y.node AND x.other < y.other
    JOIN arcs z ON z.node = x.other AND z.other = y.other
    GROUP BY x.node)
SELECT node, neighbours, coalesce(closed, 0) AS triangles,
    coalesce(merged, 0) AS merged_only_triangles,
    coalesce(closed / (neighbours * (neighbours - 1) / 2), 0) AS clustering
FROM (SELECT node, count(DISTINCT nullif(other, node)) AS neighbours FROM {EDGE_ENDPOINTS} GROUP BY node)
LEFT JOIN corners USING (node)
"""
