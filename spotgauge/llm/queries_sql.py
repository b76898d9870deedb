"""DuckDB reference implementations of the text queries that can be expressed in plain SQL."""

REPEATED_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

# Covers only the base columns; fuzzy matching cannot be expressed in plain SQL.
LICENSE_NOTICES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT *, string_agg(word || ' ', '') OVER (PARTITION BY row_id ORDER BY place
                                                ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four_words
    FROM numbered
), found AS (
    SELECT row_id, place, label FROM ahead JOIN (
        VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
               ('mit license ', 'mit')
    ) AS names(phrase, label) ON starts_with(four_words, phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (row_id) GROUP BY row_id, doc_id
"""
