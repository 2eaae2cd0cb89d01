SELECT
    model,
    count(*) AS row_count,
    avg(e * e) AS mse,
    sqrt(avg(e * e)) AS rmse,
    avg(if(e < 1, e * e / 2, e - 0.5)) AS huber,
    sqrt(avg(CASE WHEN actual >= 0 THEN pow(ln(1 + greatest(score, 0)) - ln(1 + actual), 2) END)) AS rmsle
FROM (SELECT DISTINCT *, abs(score - actual) AS e FROM prediction_log)
WHERE task = 'regression' AND isfinite(actual) AND isfinite(score)
GROUP BY ALL
