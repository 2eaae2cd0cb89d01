WITH clean AS (
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END
    FROM (SELECT latitude AS y, longitude AS x, median_house_value FROM districts)
),
binned AS (
    SELECT
        *,
        least(floor(40 * (y - min(y) OVER ()) / (max(y) OVER () - min(y) OVER ())), 39)::INT AS latitude_bin,
        least(floor(40 * (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ())), 39)::INT AS longitude_bin
    FROM clean
)
SELECT latitude_bin, longitude_bin, count(*) AS district_count, avg(median_house_value) AS mean_value
FROM binned
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
