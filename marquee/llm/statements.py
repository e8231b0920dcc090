"""DuckDB reference SQL for two of the corpus queries, used by the tests to verify their results."""

LINES_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))),
sites AS (SELECT source, count(*) AS site_pages FROM documents GROUP BY source),
counts AS (SELECT source, content, count(DISTINCT doc_id) AS pages FROM lines GROUP BY source, content),
judged AS (
    SELECT doc_id, place, line, l.content <> '' AND pages >= 5 AND 100 * pages > 2 * site_pages AS dropped
    FROM lines l
    JOIN counts c ON c.source IS NOT DISTINCT FROM l.source AND c.content = l.content
    JOIN sites s ON s.source IS NOT DISTINCT FROM l.source),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged GROUP BY doc_id)
SELECT doc_id, source, r.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN rebuilt r USING (doc_id)
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 90 * (a.size + b.size - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT dst, other FROM reached JOIN links ON src = doc_id WHERE other < dst)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""
