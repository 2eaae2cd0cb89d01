WITH long AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
    FROM (SELECT sample_id, diagnosis, COLUMNS('_mean') FROM tumours) UNPIVOT (x FOR measure IN (COLUMNS('_mean')))
    WHERE diagnosis IN ('B', 'M') AND isfinite(x)
),
binned AS (SELECT *, if(lo = hi, 0, least(floor(20 * (x - lo) / (hi - lo)), 19))::INT AS bin FROM long)
SELECT
    a.measure AS measure_a, b.measure AS measure_b, a.diagnosis, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS sample_count
FROM binned AS a JOIN binned AS b ON a.sample_id = b.sample_id AND a.measure < b.measure
GROUP BY ALL
