-- Every reading with the number of its run of zero or other readings.
WITH marked AS (
    SELECT
        *,
        coalesce(meter_reading = 0, false) AS is_zero,
        is_zero IS DISTINCT FROM lag(is_zero) OVER (PARTITION BY building_id, meter ORDER BY ts, reading_id) AS starts
    FROM $timed_readings
)
SELECT *, (sum(starts::INT) OVER (PARTITION BY building_id, meter ORDER BY ts, reading_id))::BIGINT AS run_no
FROM marked
