SELECT
    building_id,
    CASE WHEN site_id IS NULL THEN 'unregistered' WHEN readings IS NULL THEN 'silent' ELSE 'metered' END AS status
FROM buildings
FULL JOIN (SELECT building_id, count(*) AS readings FROM meter_readings GROUP BY ALL) USING (building_id)
