"""Brute-force DuckDB versions of the corpus queries that are fully expressible in plain SQL."""

_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"coalesce(regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+'), [])"
_PLAIN_WORDS = (
    rf"coalesce(regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 3], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS i
          FROM worded WHERE len(words) > 0)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM worded
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = f"""
WITH worded AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, array_to_string(words[i:i + 9], ' ') AS passage, least(len(words), 10) AS n
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS i
          FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0)),
passages AS (
    SELECT doc_id, i, n, array_to_string(words[i:i + n - 1], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - n + 1)) AS i
          FROM worded, (SELECT DISTINCT n FROM windows))),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(i, i + n)) AS word
    FROM passages JOIN windows USING (passage, n))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
