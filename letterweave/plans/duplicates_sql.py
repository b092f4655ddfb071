"""The deduplication jobs in DuckDB SQL."""

from letterweave.plans.inputs_sql import DATED_EDGES, EDGES_WITH_YEAR_RANGE

_ROW_ORDER = (
    "ORDER BY datasource, evt, sending_place NULLS FIRST, target_place NULLS FIRST"
)


def _merge_lists(column: str) -> str:
    return f"""list_sort([
        x FOR x IN list_distinct(flatten(list(string_split({column}, ';'))))
        IF x NOT IN ('', '> Missing value', 'http://kg.example/schema/missing_value')
    ]) AS {column}s"""


def _candidates(date_type: str) -> str:
    return f"""
    SELECT date, source, target, count(*) AS n_rows, count(DISTINCT datasource) AS num_datasource,
        list_sort(list(datasource)) AS datasources
    FROM {DATED_EDGES} WHERE date_type = '{date_type}'
    GROUP BY ALL HAVING num_datasource > 1
    """


DUPLICATE_CANDIDATES = _candidates("YYYY-YYYY")

DUPLICATE_CANDIDATES_DAY = f"""
SELECT date, source, target, count(*) AS n_rows, count(DISTINCT datasource) AS num_datasource,
    list(datasource {_ROW_ORDER}) AS datasources, list(evt {_ROW_ORDER}) AS evts,
    list(sending_place {_ROW_ORDER}) AS sending_places,
    list(target_place {_ROW_ORDER}) AS target_places
FROM {DATED_EDGES} WHERE date_type = 'YYYY.MM.DD'
GROUP BY ALL HAVING num_datasource > 1
"""

DUPLICATE_CANDIDATES_YEAR = _candidates("YYYY")

DUPLICATE_CANDIDATES_SAME_SOURCE = f"""
SELECT date, source, target, count(*) AS n_rows, count(DISTINCT evt) AS n_letters,
    count(DISTINCT datasource) AS num_datasource, list_sort(list(datasource)) AS datasources
FROM {DATED_EDGES} WHERE date_type = 'YYYY.MM.DD'
GROUP BY ALL HAVING n_rows > 1
"""

DUPLICATE_SOURCE_PAIRS = f"""
WITH members AS MATERIALIZED (
    SELECT date_type, datasource, row_number() OVER (ORDER BY datasource) AS member,
        dense_rank() OVER (ORDER BY date_type, date, source, target) AS candidate
    FROM {DATED_EDGES} WHERE date_type IN ('YYYY.MM.DD', 'YYYY')
    QUALIFY count(DISTINCT datasource) OVER (PARTITION BY date_type, date, source, target) > 1)
SELECT a.date_type, a.datasource AS layer_a, b.datasource AS layer_b, count(*) AS pairs,
    sum(count(*)) OVER (PARTITION BY a.date_type)::BIGINT AS total
FROM members a JOIN members b ON a.candidate = b.candidate AND a.member < b.member
GROUP BY a.date_type, layer_a, layer_b
"""

DUPLICATE_PAIR_TOTAL = f"""
SELECT date_type, count(*) AS n_groups, sum(n * (n - 1) // 2)::BIGINT AS total
FROM (
    SELECT date_type, date, source, target, count(*) AS n
    FROM {DATED_EDGES} WHERE date_type IN ('YYYY.MM.DD', 'YYYY')
    GROUP BY ALL HAVING count(DISTINCT datasource) > 1)
GROUP BY date_type
"""

DUPLICATE_FIELD_AGREEMENT = f"""
WITH cells AS (
    SELECT date, source, target, datasource, field, cell
    FROM {DATED_EDGES}
    UNPIVOT INCLUDE NULLS (cell FOR field IN (sending_place, target_place, language))
    WHERE date_type = 'YYYY.MM.DD')
SELECT a.datasource AS layer_a, b.datasource AS layer_b, field,
    count(*) FILTER (a.cell = b.cell) AS n_equal,
    count(*) FILTER (a.cell <> b.cell) AS n_different,
    count(*) FILTER (a.cell IS NOT NULL AND b.cell IS NULL) AS only_a,
    count(*) FILTER (a.cell IS NULL AND b.cell IS NOT NULL) AS only_b,
    count(*) FILTER (a.cell IS NULL AND b.cell IS NULL) AS neither
FROM cells a JOIN cells b USING (date, source, target, field)
WHERE a.datasource < b.datasource GROUP BY ALL
"""

MIXED_PRECISION_DUPLICATES = f"""
WITH spans AS {EDGES_WITH_YEAR_RANGE}
SELECT vague.*, count(*) AS candidates
FROM (
    SELECT DISTINCT evt, datasource, source, target, first_year, last_year
    FROM spans WHERE date_type <> 'YYYY.MM.DD') vague
JOIN spans sharp USING (source, target)
WHERE sharp.date_type = 'YYYY.MM.DD' AND sharp.datasource <> vague.datasource
    AND sharp.first_year BETWEEN vague.first_year AND vague.last_year
GROUP BY ALL
"""

MERGE_DUPLICATE_LETTERS = f"""
SELECT min(evt) AS evt, date_type, date, source, target, list_sort(list(DISTINCT evt)) AS evts,
    list_sort(list(DISTINCT datasource)) AS datasources,
    {_merge_lists("sending_place")}, {_merge_lists("target_place")}, {_merge_lists("language")}
FROM (
    SELECT *, count(DISTINCT datasource) OVER (PARTITION BY date_type, date, source, target) AS n,
        if(n > 1 AND date_type = 'YYYY.MM.DD' AND (source || target) IS NOT NULL, NULL, evt) AS own
    FROM {DATED_EDGES})
GROUP BY own, date_type, date, source, target
"""

_LATEST_VERDICTS = """(
    SELECT least(evt_a, evt_b) AS a, greatest(evt_a, evt_b) AS b,
        arg_max(same_letter, review_id) AS same
    FROM duplicate_reviews
    WHERE same_letter IS NOT NULL AND evt_a <> evt_b
        AND evt_a IN (SELECT evt FROM letter_edges) AND evt_b IN (SELECT evt FROM letter_edges)
    GROUP BY a, b)"""

DUPLICATE_RULE_ACCURACY = f"""
WITH edges AS MATERIALIZED {DATED_EDGES}, settled AS MATERIALIZED {_LATEST_VERDICTS},
rules AS (
    FROM (VALUES ('day', 'YYYY.MM.DD'), ('year', 'YYYY'), ('endpoints', NULL)) r(rule, kind),
        (VALUES (true), (false)) s(same_sources)),
flags AS (
    SELECT DISTINCT rule, same_sources, a, b, same
    FROM settled JOIN edges x ON x.evt = a JOIN edges y ON y.evt = b, rules
    WHERE x.source IS NOT DISTINCT FROM y.source AND x.target IS NOT DISTINCT FROM y.target
        AND (kind IS NULL OR (x.date_type = kind AND y.date_type = kind AND x.date = y.date))
        AND (same_sources OR x.datasource <> y.datasource))
SELECT *, confirmed / nullif(flagged, 0) AS "precision", confirmed / nullif(duplicates, 0) AS recall
FROM (
    SELECT rule, same_sources, (SELECT count(*) FROM settled) AS cases,
        (SELECT count(*) FROM settled WHERE same) AS duplicates,
        count(a) AS flagged, count(*) FILTER (same) AS confirmed
    FROM rules LEFT JOIN flags USING (rule, same_sources)
    GROUP BY rule, same_sources)
"""

WITHDRAW_CONFIRMED_DUPLICATES = f"""
WITH RECURSIVE ties AS (
    SELECT unnest([a, b]) AS one, unnest([b, a]) AS other FROM {_LATEST_VERDICTS} WHERE same),
joined(evt, member) AS (
    SELECT evt, evt FROM letter_edges
    UNION
    SELECT evt, other FROM joined JOIN ties ON member = one)
SELECT * FROM letter_edges
JOIN (SELECT evt, count(DISTINCT member) - 1 AS replaces FROM joined
      GROUP BY evt HAVING evt = min(member)) USING (evt)
"""
