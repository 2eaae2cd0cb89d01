WITH scored AS (
    SELECT prediction_id, task, model, actual_class, class_scores AS scores FROM $class_decisions
    UNION
    SELECT prediction_id, task, model, CASE WHEN actual IN (0, 1) THEN actual::INT END, [0, score]
    FROM prediction_log
    WHERE task = 'binary' AND isfinite(score)
),
shifted AS (SELECT *, [x - list_max(scores) FOR x IN scores] AS gaps FROM scored),
summed AS (SELECT *, list_sum([exp(x) FOR x IN gaps]) AS total FROM shifted),
losses AS (
    SELECT
        prediction_id, task, model,
        [if(exp(x) / total < 1e-12, 0, exp(x) / total) FOR x IN gaps] AS probs,
        if(ln(total) - gaps[actual_class + 1] < 1e-8, 0, ln(total) - gaps[actual_class + 1]) AS loss
    FROM summed
)
SELECT *, avg(loss) OVER (PARTITION BY task, model) AS mean_loss FROM losses
