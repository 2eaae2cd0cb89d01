SELECT
    pos, count(*) AS image_count,
    avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT unnest(range(784))::INT AS pos, unnest(pixels)::DOUBLE / 255 AS x FROM $whole_images)
GROUP BY ALL
