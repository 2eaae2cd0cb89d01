WITH long AS (
    SELECT 'lift_results' AS table_name, *
    FROM (SELECT COLUMNS(['sex', 'equipment', 'tested'])::TEXT FROM lift_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'districts' AS table_name, *
    FROM (SELECT COLUMNS(['ocean_proximity'])::TEXT FROM districts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'buildings' AS table_name, *
    FROM (SELECT COLUMNS(['primary_use'])::TEXT FROM buildings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name, value AS category, count(*) AS row_count FROM long WHERE value NOT NULL GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS share FROM counts
