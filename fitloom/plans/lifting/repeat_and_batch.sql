WITH repeated AS (
    SELECT result_id, best3_deadlift_kg * best3_deadlift_kg AS value, unnest(range(3)) AS epoch
    FROM lift_results
    WHERE isfinite(best3_deadlift_kg) AND best3_deadlift_kg > 0
)
SELECT pos // 7 AS batch_no, list(result_id ORDER BY pos) AS result_ids, list(value ORDER BY pos) AS batch_values
FROM (SELECT *, row_number() OVER (ORDER BY epoch, result_id) - 1 AS pos FROM repeated)
GROUP BY ALL
