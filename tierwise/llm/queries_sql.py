"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _tokenize_sql(table: str, key_columns: str, text_expr: str, pattern: str) -> str:
    return f"""
SELECT {key_columns}, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
FROM (SELECT {key_columns}, regexp_extract_all({text_expr}, '{pattern}') AS list FROM {table})"""


REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(list) AS line, generate_subscripts(list, 1) AS place,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, split(coalesce(text, ''), chr(10)) AS list,
            split({_LOWER_TEXT_SQL}, chr(10)) AS lowered
        FROM documents)),
frequent AS (
    SELECT key, true AS dropped FROM lines WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
        AS kept_sha256
FROM lines LEFT JOIN frequent USING (key) GROUP BY doc_id"""

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_OVERLAP = f"""
WITH words AS ({_tokenize_sql("documents", "doc_id", _LOWER_TEXT_SQL, _ALPHANUMERIC)}),
questions AS (SELECT DISTINCT item_id, text FROM benchmark),
item_words AS ({_tokenize_sql("questions", "item_id, text", _LOWER_TEXT_SQL, _ALPHANUMERIC)}),
windows AS (
    SELECT item_id, least(size, 10) AS width, list(word) OVER (
        PARTITION BY item_id, text ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM item_words QUALIFY len(run) = width),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM words),
probes AS (
    SELECT doc_id, place, onward[:width] AS run FROM runs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::varchar, ',' ORDER BY item_id::varchar) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM probes JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWER_TEXT_SQL}, '{_ALPHANUMERIC}')) AS n_words,
    coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH words AS ({_tokenize_sql("documents", "doc_id", "text", r"[^\x20\x09-\x0D]+")}),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS run
    FROM words),
judged AS (
    SELECT *, place + 49 <= size AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
