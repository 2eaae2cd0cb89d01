WITH long AS (
    SELECT 'districts' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (district_id, ocean_proximity))::DOUBLE FROM districts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lift_results' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (result_id, sex, equipment, tested))::DOUBLE FROM lift_results)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meter_readings' AS table_name, *
    FROM (SELECT COLUMNS(['meter_reading'])::DOUBLE FROM meter_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    count(x) AS value_count, count(*) - count(x) AS missing_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM long)
GROUP BY ALL
