-- The readings with their hour. Values that are not finite are null.
SELECT
    * REPLACE (CASE WHEN isfinite(meter_reading) THEN meter_reading END AS meter_reading),
    floor((epoch_us(ts) - epoch_us(TIMESTAMP '2016-01-01')) / 3600e6)::BIGINT AS hour
FROM meter_readings
