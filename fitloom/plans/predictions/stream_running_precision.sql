SELECT
    model,
    count(*) AS row_count,
    count(*) FILTER (score > 0 AND actual = 1) AS tp,
    count(*) FILTER (score > 0 AND actual = 0) AS fp,
    tp / greatest(tp + fp, 1) AS precision_value
FROM $binary_margins
GROUP BY model
