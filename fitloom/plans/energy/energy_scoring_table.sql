WITH joined AS (
    SELECT *
    FROM (
        SELECT *, floor((epoch_us(ts) - epoch_us(TIMESTAMP '2016-01-01')) / 3600e6)::BIGINT AS hour
        FROM meter_requests
    )
    LEFT JOIN $building_features USING (building_id)
    LEFT JOIN (SELECT * FROM $filled_weather WHERE hour >= 8784) USING (site_id, hour)
)
SELECT
    row_id, building_id, meter, hour,
    ((hour % 24 + 24) % 24)::INT AS hour_of_day,
    ((floor(hour / 24) % 7 + 7) % 7)::INT AS day_of_week,
    coalesce(site_id, -1) AS site_id,
    primary_use,
    coalesce(COLUMNS(* EXCLUDE (row_id, building_id, meter, ts, hour, site_id, primary_use)), -1)
FROM joined
