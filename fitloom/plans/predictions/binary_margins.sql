-- Every delivered two-class prediction that has a known outcome, repeats included.
SELECT prediction_id, task, model, actual, score
FROM prediction_log
WHERE task = 'binary' AND actual IN (0, 1) AND isfinite(score)
