SELECT
    reading_id,
    block,
    block // 2 AS validate_fold,
    [fold FOR fold IN [0, 1, 2, 3, 4, 5] IF (block - 2 * fold + 12) % 12 BETWEEN 3 AND 10] AS train_folds
FROM (SELECT reading_id, (ntile(12) OVER (ORDER BY hour, reading_id) - 1)::INT AS block FROM $timed_readings)
