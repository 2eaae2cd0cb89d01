WITH sides AS (SELECT district_id, split FROM $hash_split),
inputs AS (
    SELECT
        district_id, split, unnest(range(8)) AS place,
        unnest([
            longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income
        ]) AS value
    FROM districts JOIN sides USING (district_id)
),
medians AS (
    SELECT place, median(value) FILTER (split = 'train' AND isfinite(value)) AS middle FROM inputs GROUP BY ALL
),
filled AS (
    SELECT district_id, split, list(if(isfinite(value), value, middle) ORDER BY place) AS v
    FROM inputs JOIN medians USING (place)
    GROUP BY ALL
),
extended AS (
    SELECT
        district_id, split, unnest(range(11)) AS place,
        unnest(v || [v[4] / nullif(v[7], 0), v[6] / nullif(v[7], 0), v[5] / nullif(v[4], 0)]) AS value
    FROM filled
),
scales AS (
    SELECT place, avg(value) AS mean, stddev_pop(value) AS spread FROM extended WHERE split = 'train' GROUP BY ALL
),
scaled AS (
    SELECT district_id, split, list(coalesce((value - mean) / nullif(spread, 0), 0) ORDER BY place) AS numbers
    FROM extended LEFT JOIN scales USING (place)
    GROUP BY ALL
),
categories AS (
    SELECT list_sort(list_distinct(list(ocean_proximity)))
    FROM districts JOIN sides USING (district_id)
    WHERE split = 'train'
),
categorised AS (SELECT *, (FROM categories) AS seen FROM scaled JOIN districts USING (district_id))
SELECT district_id, split, numbers, [(name IS NOT DISTINCT FROM ocean_proximity)::INT FOR name IN seen] AS indicators
FROM categorised
