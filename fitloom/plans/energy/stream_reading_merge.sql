SELECT building_id, meter, ts, reading_id, meter_reading
FROM $timed_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY building_id, meter, ts)
