"""DuckDB reference queries for the corpus jobs, covering the results expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

TOP_K_SEARCH = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), hosts AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), spread AS (
    SELECT source, content, count(DISTINCT doc_id) AS pages FROM lines GROUP BY source, content
), judged AS (
    SELECT l.*, l.content <> '' AND pages >= 3 AND pages / total > 0.02 AS dropped
    FROM lines l
    JOIN spread s ON l.source IS NOT DISTINCT FROM s.source AND l.content = s.content
    JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
)
SELECT d.doc_id, d.source,
       CASE WHEN count(place) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')
       END AS text,
       count(place) AS n_lines, count(place) FILTER (dropped) AS n_dropped
FROM documents d LEFT JOIN judged j USING (doc_id)
GROUP BY d.doc_id, d.source
"""

BASE_LICENSE_PLACES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase))
               AS place
    FROM texts JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

NGRAM_JACCARD_JOIN = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(words) - 2, 1)),
                                 lambda i: [words[i + 1], words[i + 2], words[i + 3]])) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
          GROUP BY ALL)
    JOIN sizes sa ON sa.doc_id = a JOIN sizes sb ON sb.doc_id = b
    WHERE 100 * common >= 90 * (sa.n + sb.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = s.doc_id) AS n_links
FROM sizes s
"""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""
