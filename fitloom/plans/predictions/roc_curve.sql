SELECT
    model, threshold, tp / nullif(positives, 0) AS true_positive_rate, fp / nullif(negatives, 0) AS false_positive_rate
FROM $threshold_counts
