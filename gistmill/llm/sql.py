"""Equivalent DuckDB statements for the queries that can be expressed in plain SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS start
    FROM split
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM placed
), windows AS (
    SELECT row_no, is_item, id, n, start, array_to_string(ahead[:n], ' ') AS spelled
    FROM onward JOIN lengths ON n <= len(ahead) AND (NOT is_item OR n = least(n_words, 13))
), hit_words AS (
    SELECT d.row_no, i.id AS item_id, unnest(range(d.start, d.start + d.n)) AS place
    FROM windows d JOIN windows i ON d.spelled = i.spelled
    WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, coalesce(length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
                       AND doc_id < max(doc_id) OVER same_key, false) AS dropped
    FROM keyed WINDOW same_key AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM grouped
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM judged
"""
