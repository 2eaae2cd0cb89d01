WITH present AS (SELECT site_id, measure, value FROM $weather_values WHERE value IS NOT NULL),
curves AS (
    SELECT
        site_id, measure, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM present
    GROUP BY ALL
    HAVING low < high
),
points AS (
    SELECT *, low - 2 * bandwidth + (high - low + 4 * bandwidth) * point / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM curves)
),
densities AS (
    SELECT
        site_id, measure, point, x, bandwidth,
        sum(copies * exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) / sum(copies) AS density
    FROM points JOIN (SELECT *, count(*) AS copies FROM present GROUP BY ALL) USING (site_id, measure)
    GROUP BY ALL
)
SELECT site_id, measure, point, x, if(density < 1e-12, 0, density) AS density, bandwidth FROM densities
