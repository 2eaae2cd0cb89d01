WITH long AS (
    SELECT 'meter_readings' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM meter_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'buildings' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM buildings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM weather)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tumours' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM tumours)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) FILTER (
        value IS NULL OR (value IN ('nan', '-nan', 'inf', '-inf') AND column_name NOT IN ('primary_use', 'diagnosis'))
    ) AS missing_count
FROM long
GROUP BY ALL
