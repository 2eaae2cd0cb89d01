WITH clean AS (
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END
    FROM (SELECT * EXCLUDE (district_id, ocean_proximity) FROM districts)
),
wide AS (
    SELECT
        *,
        total_rooms / nullif(households, 0) AS rooms_per_household,
        total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room,
        population / nullif(households, 0) AS population_per_household
    FROM clean
),
pairs AS (
    SELECT feature, if(median_house_value IS NULL, NULL, value) AS x, if(value IS NULL, NULL, median_house_value) AS y
    FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (median_house_value))))
),
measured AS (
    SELECT
        feature,
        count(x) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM pairs
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature)::INT AS place FROM measured
