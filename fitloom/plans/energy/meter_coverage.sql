SELECT meter, count(*) AS building_count, count(mean) AS buildings_with_values, avg(mean) AS mean_of_means
FROM (SELECT building_id, meter, avg(meter_reading) AS mean FROM $timed_readings GROUP BY ALL)
GROUP BY ALL
