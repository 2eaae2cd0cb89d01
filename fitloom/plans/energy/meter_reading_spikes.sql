SELECT *, median(meter_reading) OVER history AS usual_reading
FROM meter_readings
WHERE isfinite(meter_reading) AND meter_reading > 0
WINDOW history AS (PARTITION BY building_id, meter ORDER BY ts, reading_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 24 AND meter_reading > 100 * usual_reading
