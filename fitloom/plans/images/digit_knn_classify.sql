-- By brute force, which only small tables allow.
WITH digits AS MATERIALIZED (SELECT * REPLACE (pixels::DOUBLE[] AS pixels) FROM $split_digits),
distances AS MATERIALIZED (
    SELECT
        test.image_id, test.label, train.image_id AS neighbour_id, train.label AS vote,
        list_distance(test.pixels, train.pixels) AS distance
    FROM digits AS test JOIN digits AS train ON test.split = 'test' AND train.split = 'train'
),
nearest AS (FROM distances QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbour_id) <= 5),
weighted AS (
    SELECT *, if(min(distance) OVER (PARTITION BY image_id) = 0, (distance = 0)::DOUBLE, 1 / distance) AS weight
    FROM nearest
),
tallied AS (
    SELECT *, count(*) OVER side AS votes, sum(weight) OVER side AS weights
    FROM weighted
    WINDOW side AS (PARTITION BY image_id, vote)
)
SELECT
    image_id, label,
    list(neighbour_id ORDER BY distance, neighbour_id) AS neighbour_ids,
    min(distance) AS nearest_distance,
    first(vote ORDER BY votes DESC, vote) AS uniform_vote,
    first(vote ORDER BY weights DESC, vote) AS distance_vote
FROM tallied
GROUP BY ALL
