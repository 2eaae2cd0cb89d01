WITH long AS (
    SELECT column_name, x FROM $full_results UNPIVOT (x FOR column_name IN (age, COLUMNS('_kg')))
),
ranges AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM long
    GROUP BY ALL
),
counts AS (
    SELECT column_name, least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS found
    FROM long JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name, bin,
    lo + bin * (hi - lo) / 50 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    coalesce(found, 0) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
