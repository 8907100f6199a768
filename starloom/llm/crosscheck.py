"""Reference DuckDB SQL for the ``queries`` with an exactly reproducible result. Tests compare the two outputs."""

EXACT_DUPLICATE_GROUPS = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM lowered
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *,
           strlen(payload) >= 1000
               AND rank() OVER (PARTITION BY payload ORDER BY page_id DESC NULLS LAST, url DESC NULLS LAST) > 1
               AS revisits,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN response_id END AS refers_to
FROM ranked
"""

URL_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), tails AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1)
                ELSE '' END AS tail
    FROM pages
), urls AS (
    SELECT page_id,
           translate(split_part(tail, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           CASE WHEN contains(tail, '/') THEN tail[strpos(tail, '/'):] ELSE '' END AS path
    FROM tails
)
SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""
