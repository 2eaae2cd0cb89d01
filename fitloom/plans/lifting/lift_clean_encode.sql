WITH kept AS (
    SELECT *, min(result_id) OVER (PARTITION BY equipment) AS first_seen
    FROM $full_results
    WHERE sex IS NOT NULL AND equipment IS NOT NULL AND age IS NOT NULL
)
SELECT
    result_id,
    (dense_rank() OVER (ORDER BY sex) - 1)::INT AS sex_code,
    (dense_rank() OVER (ORDER BY equipment) - 1)::INT AS equipment_code,
    (dense_rank() OVER (ORDER BY first_seen) - 1)::INT AS equipment_seen_code,
    age, bodyweight_kg, best3_squat_kg AS squat_kg, best3_bench_kg AS bench_kg, best3_deadlift_kg AS deadlift_kg
FROM kept
