WITH readings AS $timed_readings,
observed AS (
    SELECT building_id, meter, hour, avg(meter_reading) AS value
    FROM readings
    WHERE hour BETWEEN 0 AND 8783
    GROUP BY ALL
),
grid AS (
    SELECT building_id, meter, unnest(generate_series(low, high)) AS hour
    FROM (SELECT building_id, meter, min(hour) AS low, max(hour) AS high FROM observed GROUP BY ALL)
),
anchored AS (
    SELECT
        *,
        last_value(value IGNORE NULLS) OVER earlier AS v0,
        last_value(if(value IS NULL, NULL, hour) IGNORE NULLS) OVER earlier AS h0,
        last_value(value IGNORE NULLS) OVER later AS v1,
        last_value(if(value IS NULL, NULL, hour) IGNORE NULLS) OVER later AS h1
    FROM grid LEFT JOIN observed USING (building_id, meter, hour)
    WINDOW
        earlier AS (PARTITION BY building_id, meter ORDER BY hour),
        later AS (PARTITION BY building_id, meter ORDER BY hour DESC)
)
SELECT
    building_id, meter, hour,
    coalesce(
        value, v0 + (v1 - v0) * (hour - h0) / (h1 - h0), v0, v1, (SELECT median(meter_reading) FROM readings)
    ) AS reading,
    value IS NOT NULL AS had_reading
FROM anchored
