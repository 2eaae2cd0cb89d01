-- Every site and hour of the training year and of the scoring year, each year filled on its own.
WITH reported AS $weather_values,
observed AS (SELECT site_id, hour, measure, avg(value) AS value FROM reported GROUP BY ALL),
medians AS (SELECT measure, median(value) AS fallback FROM reported GROUP BY ALL),
grid AS (
    SELECT site_id, measure, unnest(range(17544)) AS hour FROM (SELECT DISTINCT site_id, measure FROM reported)
),
anchored AS (
    SELECT
        *,
        last_value(value IGNORE NULLS) OVER earlier AS v0,
        last_value(if(value IS NULL, NULL, hour) IGNORE NULLS) OVER earlier AS h0,
        last_value(value IGNORE NULLS) OVER later AS v1,
        last_value(if(value IS NULL, NULL, hour) IGNORE NULLS) OVER later AS h1
    FROM grid LEFT JOIN observed USING (site_id, measure, hour)
    WINDOW
        earlier AS (PARTITION BY site_id, measure, hour < 8784 ORDER BY hour),
        later AS (PARTITION BY site_id, measure, hour < 8784 ORDER BY hour DESC)
),
filled AS (
    SELECT
        site_id, hour, measure,
        coalesce(value, v0 + (v1 - v0) * (hour - h0) / (h1 - h0), v0, v1, fallback) AS value,
        (value IS NOT NULL)::TINYINT AS had
    FROM anchored JOIN medians USING (measure)
)
SELECT
    site_id,
    hour,
    max(value) FILTER (measure = 'air_temperature') AS air_temperature,
    max(value) FILTER (measure = 'dew_temperature') AS dew_temperature,
    max(value) FILTER (measure = 'cloud_coverage') AS cloud_coverage,
    max(value) FILTER (measure = 'sea_level_pressure') AS sea_level_pressure,
    max(value) FILTER (measure = 'wind_direction') AS wind_direction,
    max(value) FILTER (measure = 'wind_speed') AS wind_speed,
    max(value) FILTER (measure = 'precip_depth_1_hr') AS precip_depth_1_hr,
    max(had) FILTER (measure = 'air_temperature') AS had_air_temperature,
    max(had) FILTER (measure = 'dew_temperature') AS had_dew_temperature,
    max(had) FILTER (measure = 'cloud_coverage') AS had_cloud_coverage,
    max(had) FILTER (measure = 'sea_level_pressure') AS had_sea_level_pressure,
    max(had) FILTER (measure = 'wind_direction') AS had_wind_direction,
    max(had) FILTER (measure = 'wind_speed') AS had_wind_speed,
    max(had) FILTER (measure = 'precip_depth_1_hr') AS had_precip_depth_1_hr
FROM filled
GROUP BY ALL
