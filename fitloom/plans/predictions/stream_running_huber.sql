SELECT model, count(*) AS row_count, sum(loss) AS total_loss, avg(loss) AS mean_loss
FROM (SELECT *, abs(score - actual) AS e, if(e < 1, e * e / 2, e - 0.5) AS loss FROM prediction_log)
WHERE task = 'regression' AND isfinite(actual) AND isfinite(score)
GROUP BY ALL
