WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL::VARCHAR AS item_id, text FROM documents
        UNION ALL
        SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
    )
), places AS (
    SELECT * EXCLUDE (word),
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), item_windows AS (
    SELECT text_no AS item_no, item_id, place AS item_place, len(ahead) AS width, ahead AS passage
    FROM places
    WHERE is_item AND (place = 0 OR len(ahead) = 13)
), doc_windows AS (
    SELECT text_no, place, ahead[1:width] AS passage
    FROM places JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
    WHERE NOT is_item
), occurrences AS (
    -- Occurrences that follow each other in both the document and the item belong to one run.
    SELECT text_no, item_no, item_id, place, width, place - item_place AS shift,
        place - row_number() OVER (PARTITION BY text_no, item_no, place - item_place ORDER BY place) AS run
    FROM doc_windows JOIN item_windows USING (passage)
), hit_words AS (
    SELECT text_no, item_id, match_length, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, count(*) OVER (PARTITION BY text_no, item_no, shift, run) + width - 1 AS match_length FROM occurrences)
), findings AS (
    SELECT text_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids, max(match_length) AS longest_match
    FROM hit_words
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(findings.n_hit, 0) AS n_hit, coalesce(findings.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * findings.n_hit >= len(words), false) AS contaminated,
    coalesce(findings.longest_match, 0) AS longest_match
FROM texts LEFT JOIN findings USING (text_no)
WHERE NOT is_item
