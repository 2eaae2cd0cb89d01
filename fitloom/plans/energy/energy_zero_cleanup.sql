WITH described AS (
    SELECT
        *,
        is_zero AND count(*) OVER run >= 48 AS in_long_run,
        bool_or(hour < 3000 OR hour > 7500) OVER run AS leaves_summer,
        is_zero AND bool_or(hour = 0) OVER run AND bool_or(hour = 500) OVER run AS january,
        is_zero AND bool_or(hour = 8283) OVER run AND bool_or(hour = 8783) OVER run AS december
    FROM $numbered_runs
    WINDOW run AS (PARTITION BY building_id, meter, run_no)
)
SELECT
    reading_id, building_id, meter, hour,
    CASE
        WHEN meter NOT IN (0, 1, 2, 3) THEN 'unknown_meter'
        WHEN meter = 0 AND is_zero THEN 'bad_zero'
        WHEN meter IN (2, 3) AND in_long_run AND leaves_summer THEN 'bad_zero'
        WHEN meter = 1 AND (january OR december) AND bool_or(january) OVER series AND bool_or(december) OVER series
            THEN 'kept'
        WHEN meter = 1 AND in_long_run THEN 'bad_zero'
        ELSE 'kept'
    END AS verdict
FROM described
WINDOW series AS (PARTITION BY building_id, meter)
