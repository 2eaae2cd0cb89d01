-- One row per report and measure, with the local hour. Values that are not finite are null.
SELECT
    site_id,
    floor((epoch_us(ts) - epoch_us(TIMESTAMP '2016-01-01')) / 3600e6)::BIGINT
        + CASE WHEN site_id BETWEEN 0 AND 15
            -- Hours from GMT to local time at sites 0 to 15.
            THEN [-5, 0, -7, -5, -8, 0, -5, -5, -5, -6, -7, -5, 0, -6, -5, -5][site_id + 1]
        END AS hour,
    measure,
    CASE WHEN isfinite(value) THEN value END AS value
FROM weather
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (site_id, ts))))
