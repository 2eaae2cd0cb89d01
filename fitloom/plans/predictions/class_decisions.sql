-- Each multiclass prediction with ten finite scores, once. The actual class is null unless it is a digit.
SELECT DISTINCT
    prediction_id, example_id, task, model, class_scores,
    CASE WHEN actual IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN actual::INT END AS actual_class,
    (list_position(class_scores, list_max(class_scores)) - 1)::INT AS predicted_class
FROM prediction_log
WHERE task = 'multiclass' AND len(class_scores) = 10 AND len([x FOR x IN class_scores IF isfinite(x)]) = 10
