-- Results with three successful lifts. An age or body weight that is not finite is null.
SELECT * REPLACE (
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(bodyweight_kg) THEN bodyweight_kg END AS bodyweight_kg
)
FROM lift_results
WHERE isfinite(COLUMNS('best3_')) AND COLUMNS('best3_') > 0
