WITH placed AS (
    SELECT episode_id, step, env, reward, row_number() OVER (PARTITION BY episode_id ORDER BY step) AS place
    FROM $distinct_steps
),
summed AS (
    SELECT own.episode_id, own.step, own.env, sum(later.reward * pow(0.95, later.place - own.place)) AS total
    FROM placed AS own JOIN placed AS later ON own.episode_id = later.episode_id AND later.place >= own.place
    GROUP BY ALL
)
SELECT
    episode_id, step, env,
    total AS discounted_return,
    CASE WHEN min(total) OVER same_env < max(total) OVER same_env
        THEN (total - avg(total) OVER same_env) / stddev_pop(total) OVER same_env
    END AS advantage
FROM summed
WINDOW same_env AS (PARTITION BY env)
