WITH long AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS report, * EXCLUDE (site_id, ts) FROM weather)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (report))))
),
pairs AS (
    SELECT
        one.measure AS measure_a,
        other.measure AS measure_b,
        CASE WHEN isfinite(one.value) AND isfinite(other.value) THEN one.value END AS a,
        CASE WHEN isfinite(one.value) AND isfinite(other.value) THEN other.value END AS b
    FROM long AS one JOIN long AS other USING (report)
)
SELECT
    measure_a, measure_b, count(a) AS pair_count,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY ALL
