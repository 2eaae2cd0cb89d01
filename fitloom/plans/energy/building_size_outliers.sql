WITH sized AS (
    SELECT building_id, primary_use, square_feet FROM buildings WHERE square_feet IS NOT NULL
),
boxes AS (
    SELECT
        primary_use,
        quantile_cont(square_feet, 0.25) AS q1,
        quantile_cont(square_feet, 0.5) AS median_value,
        quantile_cont(square_feet, 0.75) AS q3
    FROM sized
    GROUP BY ALL
),
flagged AS (
    SELECT *, square_feet NOT BETWEEN q1 - 5 * (q3 - q1) AND q3 + 5 * (q3 - q1) AS is_outlier
    FROM sized JOIN boxes USING (primary_use)
)
SELECT
    * EXCLUDE (is_outlier),
    min(square_feet) FILTER (NOT is_outlier) OVER (PARTITION BY primary_use) AS low_whisker,
    max(square_feet) FILTER (NOT is_outlier) OVER (PARTITION BY primary_use) AS high_whisker,
    is_outlier
FROM flagged
