SELECT building_id, meter, run_no, is_zero, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM $numbered_runs
GROUP BY ALL
