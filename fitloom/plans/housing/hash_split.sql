WITH ids AS (
    SELECT district_id, try_cast(trunc(longitude * 1000 + latitude) AS BIGINT) AS place_id FROM districts
),
hashed AS (
    SELECT
        id,
        ('0x' || right(md5(unhex(array_to_string(
            [printf('%02x', (id >> 8 * place) & 255) FOR place IN range(8)], ''
        ))), 2))::INT AS hash_byte,
        if(hash_byte < 256 * 0.2, 'test', 'train') AS split
    FROM (SELECT district_id AS id FROM ids UNION SELECT place_id FROM ids WHERE place_id IS NOT NULL)
)
SELECT district_id, own.hash_byte, own.split, place_id, of_place.split AS place_split
FROM ids
JOIN hashed AS own ON own.id = district_id
LEFT JOIN hashed AS of_place ON of_place.id = place_id
