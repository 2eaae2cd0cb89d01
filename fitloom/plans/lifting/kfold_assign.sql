SELECT
    result_id,
    (ntile(10) OVER (ORDER BY result_id) - 1)::INT AS plain_fold,
    (ntile(10) OVER (PARTITION BY equipment ORDER BY result_id) - 1)::INT AS stratified_fold
FROM lift_results
