SELECT
    model, threshold, tp, fp,
    tp / (tp + fp) AS precision_value,
    tp / nullif(positives, 0) AS recall_value,
    2 * tp / (tp + fp + positives) AS f1,
    threshold IS NOT DISTINCT FROM min(threshold) FILTER (tp >= 9 * fp) OVER (PARTITION BY model) AS is_chosen
FROM $threshold_counts
