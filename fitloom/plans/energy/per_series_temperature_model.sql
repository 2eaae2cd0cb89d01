WITH points AS (
    SELECT building_id, meter, air_temperature AS x, ln(1 + meter_reading) AS y
    FROM $energy_training_table
    WHERE meter_reading > 0 AND had_air_temperature IN (0, 1)
),
fits AS (
    SELECT
        building_id, meter,
        if(max(x) - min(x) < 0.001, 0, regr_slope(y, x)) AS slope,
        if(max(x) - min(x) < 0.001, avg(y), regr_intercept(y, x)) AS intercept
    FROM points
    GROUP BY ALL
)
SELECT building_id, meter, count(*) AS row_count, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM points JOIN fits USING (building_id, meter)
GROUP BY ALL
