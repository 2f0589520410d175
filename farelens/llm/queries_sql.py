"""DuckDB equivalents of the SQL-expressible parts of `queries`. They compare all pairs, so use small tables."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place, list_distinct({_WORDS.format("line")}) AS words
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), members AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT a.place FROM members a JOIN members b ON a.word = b.word AND b.place < a.place
    WHERE 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, a.size, b.place, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed.place IS NULL), '') AS text,
           count(*) FILTER (len(words) > 0) AS n_lines, count(removed.place) AS n_removed
    FROM lines LEFT JOIN removed ON lines.place = removed.place GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                                  FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents)
), members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS near, b.doc_id AS far FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, a.size, b.doc_id, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, near) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, far FROM reached JOIN links USING (near)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(near) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

SOURCE_SIZES = f"""
SELECT doc_id, coalesce(len({_WORDS.format("text")}), 0) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
