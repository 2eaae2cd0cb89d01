-- Per model and distinct score, the positives and negatives that score at least as much, and all of them.
SELECT DISTINCT
    model,
    score AS threshold,
    count(*) FILTER (actual = 1) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
    count(*) FILTER (actual = 0) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
    count(*) FILTER (actual = 1) OVER (PARTITION BY model) AS positives,
    count(*) FILTER (actual = 0) OVER (PARTITION BY model) AS negatives
FROM (SELECT DISTINCT * FROM $binary_margins)
