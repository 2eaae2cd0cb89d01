WITH joined AS (
    SELECT *
    FROM $timed_readings
    LEFT JOIN $building_features USING (building_id)
    LEFT JOIN (SELECT * FROM $filled_weather WHERE hour < 8784) USING (site_id, hour)
)
SELECT
    reading_id, building_id, meter, hour,
    ((hour % 24 + 24) % 24)::INT AS hour_of_day,
    ((floor(hour / 24) % 7 + 7) % 7)::INT AS day_of_week,
    meter_reading,
    coalesce(site_id, -1) AS site_id,
    primary_use,
    coalesce(COLUMNS(* EXCLUDE (reading_id, building_id, meter, ts, hour, meter_reading, site_id, primary_use)), -1)
FROM joined
