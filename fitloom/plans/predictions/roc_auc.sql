-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM $binary_margins)
)
SELECT
    model,
    count(*) FILTER (actual = 1) AS positives,
    count(*) FILTER (actual = 0) AS negatives,
    count(DISTINCT score) AS thresholds,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model
