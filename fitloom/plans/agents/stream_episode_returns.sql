SELECT
    env, episode_id,
    count(*) AS step_count,
    max(step) AS last_step,
    sum(reward) AS episode_return,
    last(done ORDER BY step) AND list(step ORDER BY step) = range(count(*)) AS is_complete
FROM $distinct_steps
GROUP BY ALL
