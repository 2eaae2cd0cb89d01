WITH RECURSIVE points AS (
    SELECT coalesce((w - min(w) OVER ()) / nullif(max(w) OVER () - min(w) OVER (), 0), 0) AS x, y
    FROM (SELECT bodyweight_kg AS w, best3_deadlift_kg AS y FROM lift_results)
    WHERE isfinite(w) AND isfinite(y) AND y > 0
),
trace AS (
    SELECT unnest([2, 10, 50]) AS rate_pct, 0 AS iteration, 0::DOUBLE AS a, 0::DOUBLE AS b, mean
    FROM (SELECT {x: avg(x), y: avg(y), xx: avg(x * x), xy: avg(x * y), yy: avg(y * y)} AS mean FROM points)
    UNION ALL
    SELECT
        rate_pct,
        iteration + 1,
        a - rate_pct / 100 * 2 * (a + b * mean.x - mean.y),
        b - rate_pct / 100 * 2 * (a * mean.x + b * mean.xx - mean.xy),
        mean
    FROM trace
    WHERE iteration < 1000
)
SELECT
    rate_pct, iteration, a AS intercept, b AS slope,
    a * a + b * b * mean.xx + mean.yy + 2 * (a * b * mean.x - a * mean.y - b * mean.xy) AS mse
FROM trace
WHERE iteration > 0 AND a IS NOT NULL
