SELECT
    site_id,
    hour_of_day,
    count(*) AS reading_count,
    avg(ln(1 + meter_reading)) AS mean_log_reading,
    avg(air_temperature) FILTER (had_air_temperature <> -1) AS mean_temperature
FROM $energy_training_table
JOIN $energy_zero_cleanup USING (reading_id)
WHERE verdict = 'kept' AND meter_reading >= 0
GROUP BY ALL
