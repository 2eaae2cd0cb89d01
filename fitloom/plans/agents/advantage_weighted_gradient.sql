WITH terms AS (
    SELECT unnest(range(5))::INT AS pos, advantage * (action - 0.5) * unnest([1.0::DOUBLE] || state) AS term
    FROM $distinct_steps JOIN $discounted_advantages USING (episode_id, step, env)
    WHERE env = 'pole' AND action IN (0, 1) AND has_state AND advantage IS NOT NULL
)
SELECT pos, avg(term) AS gradient, count(*) AS step_count FROM terms GROUP BY ALL
