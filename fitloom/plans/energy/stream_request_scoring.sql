SELECT
    row_id,
    CASE WHEN slope IS NULL THEN 'no_model' WHEN had_air_temperature = -1 THEN 'no_weather' ELSE 'scored' END AS status,
    CASE WHEN status = 'scored' THEN greatest(exp(intercept + slope * air_temperature) - 1, 0) END AS meter_reading
FROM $energy_scoring_table
LEFT JOIN $per_series_temperature_model USING (building_id, meter)
