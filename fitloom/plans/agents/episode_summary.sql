WITH actions AS (SELECT env, action, count(*) AS action_steps FROM $distinct_steps GROUP BY ALL)
SELECT
    env, action, action_steps,
    action_steps / sum(step_count) AS action_share,
    count(*) AS episode_count,
    avg(episode_return) AS mean_return,
    stddev_pop(episode_return) AS std_return,
    min(episode_return) AS min_return,
    max(episode_return) AS max_return,
    avg(step_count) AS mean_length
FROM actions JOIN $stream_episode_returns USING (env)
GROUP BY env, action, action_steps
