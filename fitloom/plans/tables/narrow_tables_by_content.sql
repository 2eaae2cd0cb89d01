WITH numbers AS (
    SELECT 'buildings' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (primary_use))::DOUBLE FROM buildings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lift_results' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (sex, equipment, tested))::DOUBLE FROM lift_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meter_readings' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (ts))::DOUBLE FROM meter_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
texts AS (
    SELECT 'lift_results' AS table_name, *
    FROM (SELECT COLUMNS(['sex', 'equipment', 'tested'])::TEXT FROM lift_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'buildings' AS table_name, *
    FROM (SELECT COLUMNS(['primary_use'])::TEXT FROM buildings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
coded AS (
    SELECT
        *, if(value IS NULL, -1, dense_rank() OVER (PARTITION BY table_name, column_name ORDER BY value) - 1) AS code
    FROM texts
),
ranges AS (
    SELECT
        table_name, column_name,
        CASE
            WHEN column_name LIKE '%_id' OR column_name = 'square_feet' THEN 'integer'
            WHEN bool_and(coalesce(abs(value) < pow(2, 63) AND value = floor(value), false)) THEN 'integer'
            ELSE 'fraction'
        END AS kind,
        min(value) FILTER (isfinite(value)) AS min_value,
        max(value) FILTER (isfinite(value)) AS max_value
    FROM numbers
    GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'coded', min(code), max(code) FROM coded GROUP BY ALL
)
SELECT
    table_name, column_name, kind,
    CASE
        WHEN kind = 'fraction' THEN if(greatest(-min_value, max_value) > 3.4028234663852886e38, 'double', 'float')
        WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
        WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
        WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS stored_type,
    min_value, max_value
FROM ranges
