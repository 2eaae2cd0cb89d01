SELECT
    model, actual_class, predicted_class,
    (row_number() OVER cell)::INT AS place,
    example_id, prediction_id
FROM $class_decisions
WHERE actual_class IN (3, 5) AND predicted_class IN (3, 5)
WINDOW cell AS (PARTITION BY model, actual_class, predicted_class ORDER BY example_id, prediction_id)
QUALIFY place <= 25
