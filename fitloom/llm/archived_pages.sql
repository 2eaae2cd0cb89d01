WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), grouped AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS original_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN original_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN original_id < page_id THEN original_id END AS refers_to
FROM grouped
