SELECT
    building_id, site_id, primary_use, square_feet,
    CASE WHEN isfinite(year_built) THEN year_built END AS year_built,
    CASE WHEN isfinite(floor_count) THEN floor_count END AS floor_count,
    CASE WHEN isfinite(floor_count) AND floor_count <> 0 AND square_feet / floor_count >= 0
        THEN sqrt(square_feet / floor_count)
    END AS surf_area
FROM buildings
