SELECT
    building_id,
    meter,
    row_number() OVER (PARTITION BY building_id, meter ORDER BY meter_reading DESC, reading_id)::INT AS place,
    reading_id, ts, meter_reading
FROM meter_readings
WHERE isfinite(meter_reading)
QUALIFY place <= 10
