WITH counts AS (
    SELECT model, actual_class, predicted_class, count(*) AS found
    FROM $class_decisions
    WHERE actual_class IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT model, (cell // 10)::INT AS actual_class, (cell % 10)::INT AS predicted_class
    FROM (SELECT model, unnest(range(100)) AS cell FROM (SELECT DISTINCT model FROM counts))
)
SELECT
    model, actual_class, predicted_class,
    coalesce(found, 0) AS row_count,
    coalesce(found, 0) / sum(found) OVER (PARTITION BY model, actual_class) AS row_rate,
    if(actual_class = predicted_class, 0, row_rate) AS error_rate
FROM cells LEFT JOIN counts USING (model, actual_class, predicted_class)
