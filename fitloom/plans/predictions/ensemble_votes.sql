WITH weights AS (
    SELECT
        example_id, prediction_id, predicted_class,
        unnest(range(10))::INT AS class,
        exp(unnest(class_scores) - list_max(class_scores)) AS weight
    FROM $class_decisions
),
tallies AS (
    SELECT example_id, class, count(*) AS voters, count(*) FILTER (class = predicted_class) AS votes, avg(prob) AS mean
    FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY prediction_id) AS prob FROM weights)
    GROUP BY ALL
),
tops AS (
    SELECT *, max(votes) OVER example AS most_votes, max(mean) OVER example AS soft_prob
    FROM tallies
    WINDOW example AS (PARTITION BY example_id)
)
SELECT
    example_id, voters,
    min(class) FILTER (votes = most_votes) AS hard_vote,
    min(class) FILTER (mean >= soft_prob - 1e-9) AS soft_vote,
    soft_prob
FROM tops
GROUP BY ALL
