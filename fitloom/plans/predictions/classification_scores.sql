WITH decisions AS (
    SELECT task, model, actual_class, predicted_class FROM $class_decisions WHERE actual_class IS NOT NULL
    UNION ALL
    SELECT task, model, actual::INT, (score > 0)::INT FROM (SELECT DISTINCT * FROM $binary_margins)
),
classes AS (
    SELECT DISTINCT task, model, unnest(if(task = 'binary', [1], [actual_class, predicted_class])) AS class
    FROM decisions
),
per_class AS (
    SELECT
        task, model, class,
        count(*) AS row_count,
        avg((actual_class = predicted_class)::INT) AS accuracy,
        avg((actual_class = 0)::INT) AS baseline_accuracy,
        count(*) FILTER (actual_class = class AND predicted_class = class) AS hits,
        count(*) FILTER (actual_class = class) AS members,
        count(*) FILTER (predicted_class = class) AS claims
    FROM decisions JOIN classes USING (task, model)
    GROUP BY ALL
)
SELECT
    task, model, row_count, accuracy, baseline_accuracy,
    avg(hits / greatest(claims, 1)) AS precision_value,
    avg(hits / greatest(members, 1)) AS recall_value,
    avg(2 * hits / greatest(members + claims, 1)) AS f1
FROM per_class
GROUP BY ALL
